-- uses: votes
SELECT reference, question_id, tag, n_votes, n_annotators, n_tags, n_votes / n_annotators AS agreement
FROM (SELECT reference, question_id, tag, count(*) AS n_votes FROM votes GROUP BY ALL)
JOIN (
    SELECT reference, question_id, count(DISTINCT annotator) AS n_annotators, count(DISTINCT tag) AS n_tags
    FROM votes GROUP BY ALL
) USING (reference, question_id)
QUALIFY row_number() OVER (PARTITION BY reference, question_id ORDER BY n_votes DESC, tag) = 1
