-- The version of each contribution that was loaded last, with its theme and its department for statistics.
SELECT *,
       CASE WHEN left(reference, 1) IN ('1', '2', '3', '4') THEN left(reference, 1) END AS theme,
       CASE WHEN regexp_full_match(postcode, '[0-9]{5}') THEN left(postcode, if(postcode < '97', 2, 3))
            ELSE 'none' END AS department
FROM contributions
WHERE load_no IN (SELECT max(load_no) FROM contributions WHERE reference IS NOT NULL GROUP BY reference)
