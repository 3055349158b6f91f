-- uses: ingest_contributions
SELECT reference, record_no, contribution_id, title, published_at, author_id, postcode, responses,
       coalesce(len(responses), 0)::INTEGER AS n_responses,
       count(*) OVER (PARTITION BY reference) AS n_versions
FROM ingest_contributions JOIN export_records USING (record_no)
WHERE reference IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reference ORDER BY exported_at DESC, record_no DESC, document_no DESC) = 1
