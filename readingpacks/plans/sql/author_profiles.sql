-- uses: reading_times
WITH main AS (
    SELECT author_id, postcode AS main_postcode
    FROM current_contributions WHERE postcode IS NOT NULL
    GROUP BY author_id, postcode
    QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY count(*) DESC, postcode) = 1
)
SELECT author_id, count(*) AS n_contributions, count(DISTINCT theme)::INTEGER AS n_themes,
       count(DISTINCT postcode) AS n_postcodes, main_postcode, sum(weighted_words)::BIGINT AS weighted_words
FROM current_contributions JOIN reading_times USING (reference) LEFT JOIN main USING (author_id)
WHERE author_id IS NOT NULL
GROUP BY author_id, main_postcode
