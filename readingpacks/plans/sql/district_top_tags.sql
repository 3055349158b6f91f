-- uses: current_contributions, district_links
SELECT dept, district, theme,
       row_number() OVER (PARTITION BY dept, district, theme ORDER BY n_contributions DESC, tag)::INTEGER AS place,
       tag, n_contributions
FROM (
    SELECT dept, district, current_contributions.theme, tag, count(DISTINCT reference) AS n_contributions
    FROM annotations JOIN current_contributions USING (reference) JOIN district_links USING (postcode)
    WHERE tag IS NOT NULL AND current_contributions.theme IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
