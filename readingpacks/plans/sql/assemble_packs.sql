-- uses: assigned_contributions, reading_times
WITH packs AS (
    SELECT target_id, list(reference ORDER BY theme, chapter_place) AS held,
           count(*) = 100 AND max(chapter_place) = 25 AS is_complete, sum(reading_minutes)::BIGINT AS minutes
    FROM assigned_contributions JOIN reading_times USING (reference)
    GROUP BY target_id
)
SELECT target_id, if(is_complete, 'complete', 'off_quota') AS status, coalesce(held, []) AS contents,
       coalesce(minutes, 0) AS reading_minutes, reading_minutes // 60 AS reading_hours
FROM (SELECT DISTINCT target_id FROM ledger) LEFT JOIN packs USING (target_id)
