-- uses: assigned_contributions, drawable_contributions
WITH notices AS (
    SELECT reference, max(reinstated_at) AS reinstated_at FROM reinstatements WHERE reference IS NOT NULL GROUP BY ALL
), requests AS (
    SELECT reference, max(withdrawn_at) AS withdrawn_at, true AS is_requested FROM withdrawals GROUP BY reference
), readers AS (
    SELECT reference, count(*) AS n_lost FROM assigned_contributions SEMI JOIN requests USING (reference) GROUP BY ALL
)
SELECT reference, withdrawn_at::TIMESTAMPTZ AS withdrawn_at, reinstated_at::TIMESTAMPTZ AS reinstated_at,
       CASE WHEN is_requested IS NULL THEN 'not_withdrawn'
            WHEN reinstated_at > coalesce(withdrawn_at, '-infinity') THEN 'reinstated'
            ELSE 'still_withdrawn' END AS outcome,
       coalesce(n_lost, 0) AS n_former_readers,
       theme IS NOT NULL AND outcome <> 'still_withdrawn' AS can_be_drawn
FROM notices
LEFT JOIN requests USING (reference)
LEFT JOIN readers USING (reference)
LEFT JOIN drawable_contributions USING (reference)
