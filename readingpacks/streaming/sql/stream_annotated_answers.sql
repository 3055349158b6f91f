-- uses: all_responses
SELECT DISTINCT load_no, response_no, tag, reference, question_id, postcode, answer
FROM contributions JOIN all_responses USING (load_no) JOIN annotations USING (reference, question_id)
WHERE is_given AND tag IS NOT NULL
