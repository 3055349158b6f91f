-- uses: build_crosswalk
SELECT * FROM (
    SELECT 'seat_without_communes' AS gap, dept || '-' || district AS code
    FROM recipients ANTI JOIN padded_districts USING (dept, district)
    UNION
    SELECT 'district_without_recipient', dept || '-' || district
    FROM padded_districts ANTI JOIN recipients USING (dept, district)
    UNION
    SELECT 'commune_without_postcode', commune
    FROM padded_districts ANTI JOIN (FROM folded_postcodes WHERE postcode IS NOT NULL) USING (postal_commune)
    UNION
    SELECT 'postcode_without_recipient', postcode
    FROM postal_communes ANTI JOIN build_crosswalk USING (postcode)
)
WHERE code IS NOT NULL
