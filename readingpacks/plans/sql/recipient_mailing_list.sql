-- uses: addressed_recipients
SELECT target_id, row_number() OVER (ORDER BY last_name NULLS LAST, target_id)::INTEGER AS list_no,
       dept, district, last_name, first_name, sex, email
FROM (
    SELECT * FROM addressed_recipients
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY dept, district, last_name, first_name, sex) = 1
)
