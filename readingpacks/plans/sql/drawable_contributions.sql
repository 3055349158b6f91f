-- uses: current_contributions, sized_contributions, themes
SELECT reference, theme, theme_label, postcode, payload_chars
FROM current_contributions JOIN sized_contributions USING (load_no) JOIN themes USING (theme)
WHERE payload_chars < 50000
