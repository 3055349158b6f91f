-- uses: recipient_mailing_list, recipient_links, assigned_contributions
SELECT target_id, count(reference) AS n_held, count(is_local) AS n_local,
       n_local / nullif(n_held, 0) AS local_share, n_held > 0 AND 4 * n_local >= 3 * n_held AS meets_goal
FROM recipient_mailing_list
LEFT JOIN assigned_contributions USING (target_id)
LEFT JOIN (SELECT *, true AS is_local FROM recipient_links) USING (target_id, postcode)
GROUP BY target_id
