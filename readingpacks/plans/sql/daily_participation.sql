-- uses: current_contributions
WITH dated AS (
    SELECT department, author_id, try_cast(left(published_at, 10) AS DATE) AS published_day
    FROM current_contributions
    WHERE regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND published_day >= DATE '0001-01-01'
), days AS (
    SELECT department, published_day, count(*) AS n_contributions, count(DISTINCT author_id) AS n_authors,
           count(DISTINCT author_id) FILTER (published_day = first_day) AS n_new_authors
    FROM (SELECT *, min(published_day) OVER (PARTITION BY department, author_id) AS first_day FROM dated)
    GROUP BY ALL
)
SELECT *, sum(n_new_authors) OVER (PARTITION BY department ORDER BY published_day)::BIGINT AS authors_so_far FROM days
