-- uses: folded_postcodes
WITH RECURSIVE adjoining AS (
    SELECT DISTINCT a.postcode, b.postcode AS neighbour
    FROM folded_postcodes AS a JOIN folded_postcodes AS b USING (postal_commune)
), reachable (origin, postcode) AS (
    SELECT postcode, postcode FROM postal_communes WHERE postcode IS NOT NULL
    UNION
    SELECT origin, neighbour FROM reachable JOIN adjoining USING (postcode)
), zones AS (
    SELECT origin AS postcode, min(reachable.postcode) AS zone_id FROM reachable GROUP BY origin
)
SELECT postcode, zone_id, zone_postcodes, zone_authors
FROM zones JOIN (
    SELECT zone_id, count(DISTINCT postcode) AS zone_postcodes, count(DISTINCT author_id) AS zone_authors
    FROM zones LEFT JOIN contributions USING (postcode)
    GROUP BY ALL
) USING (zone_id)
