SELECT reference, count(*) AS n_rows,
       count(DISTINCT (
           contribution_id, title, published_at, author_id, author_type, postcode,
           [(item.question_id, item.question, item.answer) FOR item IN responses]
       )) AS n_contents,
       count(DISTINCT contribution_id) AS n_ids, count(DISTINCT postcode) AS n_postcodes,
       min(load_no) AS first_load, max(load_no) AS last_load,
       CASE WHEN n_ids > 1 THEN 'id_conflict' WHEN n_contents > 1 THEN 'edited' ELSE 'repeated' END AS verdict
FROM contributions
WHERE reference IS NOT NULL
GROUP BY reference
HAVING n_rows > 1
