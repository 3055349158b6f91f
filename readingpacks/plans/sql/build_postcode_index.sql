-- uses: drawable_contributions
SELECT theme, postcode, count(*) AS n_entries FROM drawable_contributions GROUP BY ALL
