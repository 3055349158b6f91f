-- uses: recipient_links
SELECT target_id, postcode, town, meeting_date, count(*) AS n_reports, list_sort(list_distinct(list(url))) AS urls
FROM meeting_docs JOIN recipient_links USING (postcode)
WHERE town IS NOT NULL AND meeting_date IS NOT NULL
GROUP BY ALL
