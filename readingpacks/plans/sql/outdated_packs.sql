-- uses: current_contributions, newest_exports
WITH versions AS (
    SELECT reference, title, postcode, published_at, responses FROM current_contributions WHERE theme IS NOT NULL
    UNION ALL
    SELECT reference, title, postcode, published_at, responses FROM newest_exports
), edited AS (
    SELECT reference, count(DISTINCT [postcode]) > 1 AS has_moved
    FROM versions
    GROUP BY reference
    HAVING count(DISTINCT (
        title, postcode, left(published_at, 10), [(item.question, item.answer) FOR item IN responses]
    )) > 1
)
SELECT target_id, count(*) AS n_edited, count(*) FILTER (has_moved) AS n_moved
FROM (SELECT DISTINCT target_id, reference FROM ledger) JOIN edited USING (reference)
GROUP BY target_id
