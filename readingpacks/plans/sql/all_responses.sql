-- Every response of every version, and whether its answer is more than white space.
SELECT load_no, response_no, response.question_id, response.question, response.answer,
       coalesce(regexp_matches(response.answer, '[^\p{Z}\x09-\x0D\x1C-\x1F\x{85}]'), false) AS is_given
FROM (
    SELECT load_no, unnest(responses) AS response, generate_subscripts(responses, 1)::INTEGER AS response_no
    FROM contributions
)
