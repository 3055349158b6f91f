-- uses: current_contributions, all_responses, district_links
WITH ballots AS (
    SELECT postcode, question_id, (lower(answer) = 'oui')::INTEGER AS yes
    FROM current_contributions JOIN all_responses USING (load_no)
    WHERE lower(answer) IN ('oui', 'non')
)
SELECT dept, district, question_id, sum(yes)::BIGINT AS n_yes, sum(1 - yes)::BIGINT AS n_no,
       avg(yes) AS yes_share, national_share
FROM ballots
JOIN district_links USING (postcode)
JOIN (SELECT question_id, avg(yes) AS national_share FROM ballots GROUP BY ALL) USING (question_id)
GROUP BY ALL
