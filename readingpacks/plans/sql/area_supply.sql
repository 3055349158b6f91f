-- uses: areas, drawable_contributions
WITH stock AS (
    SELECT postcode, theme, count(*) AS n FROM drawable_contributions GROUP BY ALL
), counted AS (
    SELECT target_id, wanted.theme, department,
           coalesce(sum(n) FILTER (starts_with(postcode, target_id)), 0)::BIGINT AS n_own,
           coalesce(sum(n), 0)::BIGINT AS n_department
    FROM (SELECT *, unnest(['1', '2', '3', '4']) AS theme FROM areas) AS wanted
    LEFT JOIN stock ON stock.theme = wanted.theme AND starts_with(postcode, department)
    GROUP BY ALL
)
SELECT *, CASE WHEN n_own >= 25 THEN 'own' WHEN n_department >= 25 THEN 'department' ELSE 'short' END AS supply
FROM counted
