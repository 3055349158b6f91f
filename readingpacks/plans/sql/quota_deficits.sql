-- uses: addressed_recipients, areas, assigned_contributions
WITH targets AS (
    SELECT target_id FROM addressed_recipients UNION SELECT target_id FROM areas UNION SELECT target_id FROM ledger
), counted AS (
    SELECT target_id, theme, count(reference) AS n_held
    FROM (SELECT target_id, unnest(['1', '2', '3', '4']) AS theme FROM targets)
    LEFT JOIN assigned_contributions USING (target_id, theme)
    GROUP BY ALL
)
SELECT *, greatest(25 - n_held, 0) AS deficit, bool_and(n_held = 25) OVER (PARTITION BY target_id) AS pack_ready
FROM counted
