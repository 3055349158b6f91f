-- The postal register with city boroughs under the code of their city.
SELECT postcode,
       CASE WHEN postcode BETWEEN '13001' AND '13016' THEN '13055'
            WHEN postcode BETWEEN '69001' AND '69009' THEN '69123'
            WHEN starts_with(postcode, '75') THEN '75056'
            ELSE commune END AS postal_commune
FROM postal_communes
