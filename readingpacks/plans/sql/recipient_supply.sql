-- uses: recipient_mailing_list, recipient_links, drawable_contributions
WITH local AS (
    SELECT target_id, theme, reference, n_readers,
           EXISTS (FROM ledger AS l WHERE l.target_id = links.target_id AND l.reference = pool.reference) AS is_held
    FROM drawable_contributions AS pool
    JOIN (SELECT *, count(*) OVER (PARTITION BY postcode) AS n_readers FROM recipient_links) AS links USING (postcode)
)
SELECT target_id, theme, count(reference) AS n_local, count(*) FILTER (n_readers = 1) AS n_unshared,
       count(*) FILTER (NOT is_held) AS n_available
FROM (SELECT target_id, unnest(['1', '2', '3', '4']) AS theme FROM recipient_mailing_list)
LEFT JOIN local USING (target_id, theme)
GROUP BY ALL
