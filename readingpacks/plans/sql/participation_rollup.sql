-- uses: current_contributions
SELECT grouping(department, theme, author_type)::INTEGER AS total_level, department, theme, author_type,
       count(*) AS n_contributions, count(DISTINCT author_id) AS n_authors
FROM (SELECT * REPLACE (coalesce(theme, 'none') AS theme) FROM current_contributions)
GROUP BY CUBE (department, theme, author_type)
HAVING count(*) > 0
