-- uses: recipient_mailing_list, recipient_links, district_ranks
WITH authors AS (
    SELECT target_id, count(DISTINCT author_id) AS n
    FROM contributions JOIN recipient_links USING (postcode)
    GROUP BY ALL
), joined AS (
    SELECT target_id, count(*) AS n FROM contributions JOIN build_crosswalk USING (postcode) GROUP BY ALL
), meetings AS (
    SELECT target_id, count(*) AS reports, count(DISTINCT meeting_date || postcode || town) AS held
    FROM meeting_docs JOIN recipient_links USING (postcode)
    GROUP BY ALL
)
SELECT target_id,
       if(sex = 'M', 'Monsieur le député', 'Madame la députée') AS honorific,
       coalesce(authors.n, 0) AS n_authors,
       coalesce(joined.n, 0) AS n_joined_rows,
       rank_national,
       rank_dept,
       CASE WHEN authors.n > 0 THEN rank_national || if(rank_national = 1, 'ère', 'e') END AS national_label,
       CASE WHEN authors.n > 0 THEN rank_dept || if(rank_dept = 1, 'ère', 'e') END AS dept_label,
       coalesce(reports, 0) AS n_reports,
       coalesce(held, 0) AS n_meetings,
       reports || if(reports > 1, ' documents', ' document') || ' concernant '
           || held || if(held > 1, ' réunions', ' réunion') AS meeting_label
FROM recipient_mailing_list
LEFT JOIN district_ranks USING (dept, district)
LEFT JOIN authors USING (target_id)
LEFT JOIN joined USING (target_id)
LEFT JOIN meetings USING (target_id)
