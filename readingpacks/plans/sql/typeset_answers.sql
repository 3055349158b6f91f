-- uses: clean_answers
SELECT load_no, response_no,
       if(length(tidy) > 1, upper(replace(tidy[1], 'ß', 'ss')) || tidy[2:], tidy) AS typeset,
       replace(typeset, '. ', '.\newline' || chr(13) || chr(10)) AS with_breaks
FROM (
    SELECT *, latin1_text.regexp_replace('[&%$#_{}~\\]', '\\\0', 'g')
                  .replace('«', ' \og ').replace('»', ' \fg ')
                  .regexp_replace(' +([.,])', '\1', 'g') AS tidy
    FROM clean_answers
)
