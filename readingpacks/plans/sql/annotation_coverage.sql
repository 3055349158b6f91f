-- uses: classify_answers, annotation_consensus
SELECT question_id, count(is_answer) AS n_answers,
       count(is_answer) FILTER (n_annotators >= 1) AS n_annotated,
       count(is_answer) FILTER (n_annotators >= 2) AS n_reviewed,
       count(*) FILTER (is_answer IS NULL) AS n_orphans,
       n_annotated / nullif(n_answers, 0) AS coverage
FROM (SELECT DISTINCT reference, question_id, true AS is_answer FROM classify_answers WHERE question_id IS NOT NULL)
FULL JOIN annotation_consensus USING (reference, question_id)
GROUP BY question_id
