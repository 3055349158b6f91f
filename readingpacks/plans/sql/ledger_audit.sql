-- uses: drawable_contributions
WITH checked AS (
    SELECT entry_no, target_id, reference, theme,
           CASE WHEN reference IS NULL THEN 'no_reference'
                WHEN entry_no > min(entry_no) OVER (PARTITION BY target_id, reference) THEN 'repeat'
                WHEN reference NOT IN (SELECT reference FROM current_contributions) THEN 'unknown_reference'
                WHEN theme IS NULL THEN 'not_drawable'
                WHEN NOT contains(target_id, ',')
                     AND starts_with(postcode, left(target_id, if(target_id < '97', 2, 3))) IS NOT TRUE
                    THEN 'outside_area' END AS fault
    FROM ledger LEFT JOIN drawable_contributions USING (reference)
)
SELECT entry_no, target_id, reference, coalesce(fault, 'over_quota') AS problem
FROM checked
QUALIFY fault IS NOT NULL OR row_number() OVER (PARTITION BY target_id, theme, fault ORDER BY entry_no) > 25
