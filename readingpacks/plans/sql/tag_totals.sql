-- uses: votes
SELECT *, total_weight / nullif(sum(total_weight) OVER (PARTITION BY question_id), 0) AS weight_share
FROM (
    SELECT question_id, tag, count(*) AS n_votes, count(DISTINCT reference) AS n_references,
           count(DISTINCT annotator) AS n_annotators, sum(weight) AS total_weight
    FROM votes GROUP BY ALL
)
