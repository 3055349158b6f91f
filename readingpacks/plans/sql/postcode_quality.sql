-- uses: build_crosswalk
WITH checked AS (
    SELECT *,
           CASE WHEN coalesce(postcode, '') = '' THEN 'missing'
                WHEN postcode IN (SELECT postcode FROM build_crosswalk) THEN 'linked'
                WHEN postcode IN (SELECT postcode FROM postal_communes) THEN 'unlinked'
                WHEN regexp_full_match(postcode, '[0-9]{5}') THEN 'unknown'
                ELSE 'malformed' END AS status,
           replace(postcode, ' ', '') AS unspaced,
           if(length(unspaced) = 4, '0' || unspaced, unspaced) AS repaired
    FROM (SELECT postcode, count(*) AS n_rows, count(DISTINCT author_id) AS n_authors FROM contributions GROUP BY ALL)
)
SELECT postcode, status,
       CASE WHEN status = 'malformed' AND repaired IN (SELECT postcode FROM postal_communes) THEN repaired END
           AS suggestion,
       n_rows, n_authors
FROM checked
