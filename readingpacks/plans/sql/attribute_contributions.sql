-- uses: current_contributions, district_links
SELECT reference, dept, district, postcode, author_id, count(*) OVER (PARTITION BY reference)::INTEGER AS n_districts
FROM current_contributions JOIN district_links USING (postcode)
