-- uses: drawable_contributions
SELECT reference, theme, postcode, coalesce(postcode NOT BETWEEN '01' AND '97', false) AS out_of_area
FROM drawable_contributions ANTI JOIN ledger USING (reference)
