-- uses: drawable_contributions, ingest_contributions, themes
WITH exported AS (
    SELECT reference, left(reference, 1) AS theme, postcode,
           length(to_json(struct_pack(
               contribution_id, reference, title, published_at, author_id, author_type, postcode, responses
           ))::VARCHAR) AS payload_chars
    FROM ingest_contributions JOIN export_records USING (record_no)
    QUALIFY row_number() OVER (PARTITION BY reference ORDER BY exported_at DESC, record_no DESC, document_no DESC) = 1
), merged AS (
    SELECT reference, theme, postcode FROM drawable_contributions ANTI JOIN exported USING (reference)
    UNION ALL
    SELECT reference, theme, postcode FROM exported SEMI JOIN themes USING (theme) WHERE payload_chars < 50000
), entries AS (
    SELECT theme, postcode, bool_or(NOT is_new) AS was_there, bool_or(is_new) AS is_there
    FROM (
        SELECT reference, theme, postcode, false AS is_new FROM drawable_contributions
        UNION ALL
        SELECT reference, theme, postcode, true FROM merged ANTI JOIN withdrawals USING (reference)
    )
    GROUP BY theme, postcode, reference
)
SELECT theme, postcode, count(*) FILTER (was_there) AS n_before, count(*) FILTER (NOT was_there) AS n_added,
       count(*) FILTER (NOT is_there) AS n_removed, count(*) FILTER (is_there) AS n_after
FROM entries
GROUP BY ALL
