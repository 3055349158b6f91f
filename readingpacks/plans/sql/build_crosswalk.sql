-- uses: addressed_recipients, padded_districts, folded_postcodes
SELECT target_id, dept, district, last_name, first_name, sex, commune, postcode, email
FROM addressed_recipients
JOIN padded_districts USING (dept, district)
JOIN folded_postcodes USING (postal_commune)
