-- uses: current_contributions, all_responses
SELECT reference, coalesce(response_no, 0) AS response_no, question_id, question, answer,
       CASE WHEN answer IS NULL THEN 'unanswered'
            WHEN question IS NULL OR length(question) < 25 OR question = 'Si oui, de quelle manière ?' THEN 'follow_up'
            WHEN lower(answer) IN ('oui', 'non') THEN 'yes_no'
            ELSE 'free_text' END AS kind,
       count(answer) OVER (PARTITION BY reference)::INTEGER AS n_answers
FROM current_contributions LEFT JOIN (FROM all_responses WHERE is_given) USING (load_no)
