-- The district register with codes of standard width, and each commune's code in the postal register.
SELECT *,
       CASE WHEN dept IN ('ZA', 'ZB', 'ZC', 'ZD', 'ZM', 'ZS') THEN '97' || commune[3:]
            WHEN dept IN ('ZN', 'ZP', 'ZX', 'ZZ') THEN '98' || commune[3:]
            ELSE commune END AS postal_commune
FROM (
    SELECT ('00' || raw.dept)[-2:] AS dept,
           ('00' || raw.district)[-2:] AS district,
           ('00' || raw.dept)[-2:] || ('000' || raw.commune)[-3:] AS commune
    FROM district_communes AS raw
)
