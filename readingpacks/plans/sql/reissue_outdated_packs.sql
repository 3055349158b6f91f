-- uses: assemble_packs, assigned_contributions, current_contributions, newest_exports, reading_times
WITH edits AS (
    SELECT reference,
           coalesce(list_sum([
               10 + len(regexp_extract_all(item.answer, '[A-Za-z01]+')) FOR item IN new.responses IF item.answer <> ''
           ]), 0) // 150 AS new_minutes
    FROM current_contributions AS old JOIN newest_exports AS new USING (reference)
    WHERE [old.title, old.published_at, old.postcode] IS DISTINCT FROM [new.title, new.published_at, new.postcode]
       OR coalesce([[item.question_id, item.question, item.answer] FOR item IN old.responses], []) IS DISTINCT FROM
          coalesce([[item.question_id, item.question, item.answer] FOR item IN new.responses], [])
), packs AS (
    SELECT target_id,
           list(reference ORDER BY theme, chapter_place) FILTER (new_minutes IS NOT NULL) AS changed,
           sum(coalesce(new_minutes, reading_minutes))::BIGINT AS minutes
    FROM assigned_contributions JOIN reading_times USING (reference) LEFT JOIN edits USING (reference)
    GROUP BY target_id
)
SELECT target_id, if(changed IS NULL, 'kept', 'reissued') AS outcome, coalesce(changed, []) AS edited,
       assemble_packs.reading_minutes AS minutes_before, minutes AS reading_minutes, minutes // 60 AS reading_hours
FROM assemble_packs JOIN packs USING (target_id)
WHERE status = 'complete'
