-- uses: district_links
SELECT *,
       rank() OVER (ORDER BY n_authors DESC) AS rank_national,
       rank() OVER (PARTITION BY dept ORDER BY n_authors DESC) AS rank_dept
FROM (
    SELECT dept, district, count(DISTINCT author_id) AS n_authors, count(DISTINCT contribution_id) AS n_contributions
    FROM contributions JOIN district_links USING (postcode)
    GROUP BY ALL
)
