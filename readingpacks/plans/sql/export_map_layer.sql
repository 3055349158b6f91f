-- uses: build_crosswalk
SELECT dept, district, first_name, last_name, target_id AS url,
       avg(lon) FILTER (lat IS NOT NULL) AS longitude,
       avg(lat) FILTER (lon IS NOT NULL) AS latitude
FROM build_crosswalk JOIN postal_communes USING (postcode)
GROUP BY ALL
