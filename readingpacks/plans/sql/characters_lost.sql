-- uses: current_contributions
WITH texts AS (
    SELECT reference, unnest(list_concat([title], [item.answer FOR item IN responses])) AS text
    FROM current_contributions
)
SELECT code_point, count(*) AS n_occurrences, count(DISTINCT reference) AS n_contributions
FROM (SELECT reference, unicode(unnest(regexp_extract_all(text, '[^ -~]'))) AS code_point FROM texts)
WHERE code_point NOT BETWEEN 32 AND 255 AND code_point NOT IN (8216, 8217, 8220, 8221)
GROUP BY ALL
