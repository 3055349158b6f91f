SELECT *,
       replace(concat(last_name, ',', first_name), ' ', '_') AS target_id,
       concat(first_name, '.', last_name).lower().strip_accents()
           .replace('æ', 'ae').replace('œ', 'oe').replace(' ', '') || '@example.org' AS email
FROM recipients
