-- uses: reading_times
SELECT *, weighted_words / 150 / 60 AS reading_hours, reading_hours / 8 / 365 AS reading_years
FROM (
    SELECT if(grouping(theme) = 1, 'all', coalesce(theme, 'none')) AS theme, count(*) AS n_contributions,
           coalesce(sum(weighted_words), 0)::BIGINT AS weighted_words
    FROM reading_times JOIN current_contributions USING (reference)
    GROUP BY ROLLUP (theme)
)
