-- uses: district_ranks, ingest_contributions
WITH counted AS (
    SELECT dept, district, count(DISTINCT author_id) AS n_authors, count(DISTINCT contribution_id) AS n_contributions
    FROM (
        SELECT postcode, author_id, contribution_id FROM contributions
        UNION ALL
        SELECT postcode, author_id, contribution_id FROM ingest_contributions
    ) JOIN district_links USING (postcode)
    GROUP BY ALL
)
SELECT counted.*,
       rank() OVER (ORDER BY counted.n_authors DESC) AS rank_national,
       rank() OVER (PARTITION BY dept ORDER BY counted.n_authors DESC) AS rank_dept,
       counted.n_authors - coalesce(earlier.n_authors, 0) AS new_authors,
       earlier.rank_national AS rank_before
FROM counted LEFT JOIN district_ranks AS earlier USING (dept, district)
