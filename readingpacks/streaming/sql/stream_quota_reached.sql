-- uses: timed_contributions, recipient_links
SELECT target_id, theme, greatest(25 - count(*), 0)::INTEGER AS n_missing, list(since ORDER BY since)[25] AS reached_at
FROM (
    SELECT target_id, theme, reference, min(time) AS since
    FROM timed_contributions JOIN recipient_links USING (postcode)
    WHERE time IS NOT NULL AND theme IS NOT NULL
    GROUP BY ALL
)
GROUP BY target_id, theme
