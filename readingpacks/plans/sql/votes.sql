SELECT reference, question_id, tag, annotator, coalesce(max(weight) FILTER (isfinite(weight)), 0) AS weight
FROM annotations
WHERE reference IS NOT NULL AND question_id IS NOT NULL AND tag IS NOT NULL AND annotator IS NOT NULL
GROUP BY ALL
