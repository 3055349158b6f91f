-- uses: current_contributions, all_responses
SELECT *, weighted_words // 150 AS reading_minutes,
       if(weighted_words > 150, reading_minutes::VARCHAR, 'moins de 1') AS reading_label
FROM (
    SELECT reference,
           coalesce(sum(10 + len(regexp_extract_all(answer, '[A-Za-z01]+'))) FILTER (answer <> ''), 0)::BIGINT
               AS weighted_words
    FROM current_contributions LEFT JOIN all_responses USING (load_no)
    GROUP BY ALL
)
