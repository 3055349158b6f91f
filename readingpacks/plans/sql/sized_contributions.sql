-- The length of every version as compact JSON.
SELECT load_no,
       length(to_json(struct_pack(
           contribution_id, reference, title, published_at, author_id, author_type, postcode, responses
       ))::VARCHAR) AS payload_chars
FROM contributions
