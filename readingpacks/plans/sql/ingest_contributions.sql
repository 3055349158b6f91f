WITH lists AS (
    SELECT record_no,
           CASE WHEN NOT coalesce(json_valid(payload), false) THEN []
                WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]')
                ELSE [payload::JSON] END AS forms
    FROM export_records
), forms AS (
    SELECT record_no, generate_subscripts(forms, 1)::INTEGER AS document_no, unnest(forms) AS form FROM lists
)
SELECT record_no, document_no,
       form ->> 'id' AS contribution_id,
       form ->> 'reference' AS reference,
       form ->> 'title' AS title,
       form ->> 'publishedAt' AS published_at,
       form ->> 'authorId' AS author_id,
       form ->> 'authorType' AS author_type,
       form ->> 'authorZipCode' AS postcode,
       CASE WHEN json_type(form, '$.responses') = 'ARRAY' THEN [
           {question_id: item ->> 'questionId', question: item ->> 'questionTitle', answer: item ->> 'formattedValue'}
           FOR item IN json_extract(form, '$.responses[*]')
       ] END AS responses
FROM forms
WHERE json_type(form) = 'OBJECT'
