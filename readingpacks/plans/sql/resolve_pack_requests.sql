WITH asked AS (
    SELECT DISTINCT target_id,
           CASE WHEN contains(target_id, ',') THEN 'recipient'
                WHEN length(target_id) = 5 THEN 'postcode' ELSE 'department' END AS kind,
           if(kind = 'recipient', replace(split_part(target_id, ',', 1), '_', ' '), NULL) AS last_name,
           if(kind = 'recipient', replace(split_part(target_id, ',', 2), '_', ' '), NULL) AS first_name
    FROM ledger
)
SELECT *,
       CASE kind
           WHEN 'recipient' THEN EXISTS (
               FROM recipients AS r
               WHERE coalesce(r.last_name, '') = asked.last_name AND coalesce(r.first_name, '') = asked.first_name)
           WHEN 'postcode' THEN EXISTS (FROM postal_communes WHERE postcode = target_id AND commune_name IS NOT NULL)
           ELSE EXISTS (FROM departments WHERE dept = if(target_id = '20', '2A', target_id) AND dept_name IS NOT NULL)
       END AS is_known
FROM asked
