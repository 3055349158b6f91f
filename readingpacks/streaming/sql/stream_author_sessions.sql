-- uses: timed_contributions
WITH paused AS (
    SELECT *, time - lag(time) OVER (PARTITION BY author_id ORDER BY time) > INTERVAL 30 MINUTE AS starts_session
    FROM timed_contributions
    WHERE time IS NOT NULL AND author_id IS NOT NULL
)
SELECT author_id, min(time) AS session_start, max(time) AS session_end,
       count(DISTINCT reference) AS n_references, count(DISTINCT theme)::INTEGER AS n_themes
FROM (SELECT *, count(*) FILTER (starts_session) OVER (PARTITION BY author_id ORDER BY time) AS session_no FROM paused)
GROUP BY author_id, session_no
