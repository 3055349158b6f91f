-- uses: current_contributions
SELECT department, theme, count(DISTINCT reference) AS n_contributions,
       count(DISTINCT reference) FILTER (target_id IS NOT NULL) AS n_assigned,
       count(DISTINCT reference) FILTER (contains(target_id, ',')) AS n_to_person,
       count(target_id) AS n_assignments, n_assigned / n_contributions AS coverage
FROM current_contributions LEFT JOIN (SELECT DISTINCT target_id, reference FROM ledger) USING (reference)
WHERE theme IS NOT NULL
GROUP BY department, theme
