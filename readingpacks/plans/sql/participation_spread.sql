-- uses: district_ranks
SELECT dept, count(*) AS n_districts, count(*) FILTER (n = 0) AS n_silent, min(n) AS min_authors,
       median(n) AS median_authors, max(n) AS max_authors, max(n) / min(n) FILTER (n > 0) AS spread
FROM (
    SELECT dept, coalesce(n_authors, 0) AS n
    FROM (SELECT DISTINCT dept, district FROM build_crosswalk) LEFT JOIN district_ranks USING (dept, district)
)
GROUP BY ROLLUP (dept)
HAVING count(*) > 0
