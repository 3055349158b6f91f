-- uses: newest_exports, current_contributions
SELECT reference, contribution_id, title, published_at, author_id, postcode, n_responses,
       if(reference IN (SELECT reference FROM current_contributions), 'updated', 'inserted') AS outcome
FROM newest_exports
UNION ALL
SELECT reference, contribution_id, title, published_at, author_id, postcode,
       coalesce(len(responses), 0)::INTEGER, 'kept'
FROM current_contributions ANTI JOIN newest_exports USING (reference)
