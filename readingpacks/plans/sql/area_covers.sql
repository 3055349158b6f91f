-- uses: areas
SELECT *, if(kind = 'postcode', replace(label, ', ', '\newline '), label) AS cover_text
FROM (
    SELECT target_id, kind, row_number() OVER (ORDER BY kind, target_id)::INTEGER AS list_no,
           CASE kind
               WHEN 'postcode' THEN (
                   SELECT string_agg(DISTINCT commune_name, ', ' ORDER BY commune_name)
                   FROM postal_communes WHERE postcode = target_id)
               ELSE (SELECT min(dept_name) FROM departments WHERE dept = if(target_id = '20', '2A', target_id))
                    || ' (' || target_id || ')'
           END AS label
    FROM areas
)
