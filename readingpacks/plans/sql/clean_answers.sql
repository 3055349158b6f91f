-- uses: all_responses
SELECT load_no, response_no,
       replace(replace(replace(COLUMNS('_text'), '&amp;', ' & '), '&gt;', ' > '), '&lt;', ' < ')
FROM (
    SELECT load_no, response_no, translate(coalesce(answer, ''), '‘’“”^', '''''"" ') AS plain,
           regexp_replace(plain, '[^\x20-\x{FF}]', '', 'g') AS latin1_text,
           regexp_replace(plain, '[\x00-\x1F]', '', 'g') AS unicode_text
    FROM all_responses
)
