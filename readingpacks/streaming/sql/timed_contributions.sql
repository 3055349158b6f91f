-- Every version with its theme and its clock time, each null where there is no valid one.
SELECT *,
       CASE WHEN left(reference, 1) IN ('1', '2', '3', '4') THEN left(reference, 1) END AS theme,
       CASE WHEN regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
                 AND published_at >= '0001'
            THEN try_cast(left(published_at, 19) AS TIMESTAMP) END AS time
FROM contributions
