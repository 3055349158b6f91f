-- uses: timed_contributions
SELECT date_trunc('hour', time) AS hour_start, theme, count(*) AS n_rows, count(DISTINCT reference) AS n_references
FROM timed_contributions
WHERE time IS NOT NULL AND theme IS NOT NULL
GROUP BY ALL
