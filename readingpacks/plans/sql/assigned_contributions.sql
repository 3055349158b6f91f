-- uses: current_contributions
SELECT target_id, reference, theme,
       row_number() OVER (PARTITION BY target_id, theme ORDER BY first_entry)::INTEGER AS chapter_place,
       title, author_id, postcode, count(*) OVER (PARTITION BY reference) AS n_readers
FROM (SELECT target_id, reference, min(entry_no) AS first_entry FROM ledger GROUP BY ALL)
JOIN current_contributions USING (reference)
WHERE theme IS NOT NULL
