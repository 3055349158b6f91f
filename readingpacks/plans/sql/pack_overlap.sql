-- uses: assigned_contributions
WITH sets AS (SELECT target_id, reference, count(*) OVER (PARTITION BY target_id) AS size FROM assigned_contributions)
SELECT a.target_id AS target_a, b.target_id AS target_b, count(*) AS n_shared,
       count(*) / (any_value(a.size + b.size) - count(*)) AS overlap
FROM sets AS a JOIN sets AS b ON a.reference = b.reference AND a.target_id < b.target_id
GROUP BY target_a, target_b
