SELECT postcode, longitude, latitude, coalesce(COLUMNS('^n_'), 0)
FROM (
    SELECT postcode, avg(lon) FILTER (lat IS NOT NULL) AS longitude, avg(lat) FILTER (lon IS NOT NULL) AS latitude
    FROM postal_communes WHERE postcode IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT postcode, count(DISTINCT author_id) AS n_authors, count(DISTINCT contribution_id) AS n_contributions
    FROM contributions GROUP BY ALL
) USING (postcode)
LEFT JOIN (
    SELECT postcode, count(*) AS n_reports,
           count(DISTINCT (town, meeting_date)) FILTER (town IS NOT NULL AND meeting_date IS NOT NULL) AS n_meetings
    FROM meeting_docs GROUP BY ALL
) USING (postcode)
