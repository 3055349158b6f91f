-- uses: current_contributions, all_responses
SELECT theme, question_id, count(*) AS n_asked, count(*) FILTER (is_given) AS n_answered,
       n_answered / n_asked AS answer_rate,
       avg(length(answer)) FILTER (is_given) AS mean_chars,
       max(length(answer)) FILTER (is_given) AS max_chars
FROM current_contributions JOIN all_responses USING (load_no)
WHERE theme IS NOT NULL
GROUP BY theme, question_id
