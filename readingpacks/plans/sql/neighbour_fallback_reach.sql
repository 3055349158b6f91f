-- uses: district_links, drawable_contributions
WITH RECURSIVE seats AS (
    SELECT DISTINCT dept, district, dept || district AS seat, postcode FROM build_crosswalk
), adjoining AS (
    SELECT DISTINCT a.seat, b.seat AS neighbour FROM seats AS a JOIN seats AS b USING (postcode)
), rings (origin, hops, inside) AS (
    SELECT DISTINCT seat, 0, [seat] FROM seats
    UNION ALL
    SELECT origin, hops + 1, list(DISTINCT neighbour)
    FROM (SELECT origin, hops, len(inside) AS n_inside, unnest(inside) AS seat FROM rings) JOIN adjoining USING (seat)
    GROUP BY origin, hops, n_inside
    HAVING count(DISTINCT neighbour) > n_inside
), reached AS (
    SELECT DISTINCT origin, hops, postcode FROM (SELECT *, unnest(inside) AS seat FROM rings) JOIN seats USING (seat)
), supplies AS (
    SELECT origin AS seat, hops, theme, count(reference) AS supply
    FROM (SELECT *, unnest(['1', '2', '3', '4']) AS theme FROM reached)
    LEFT JOIN drawable_contributions USING (postcode, theme)
    GROUP BY ALL
)
SELECT dept, district, theme, min(hops) FILTER (supply >= 25) AS hops,
       coalesce(min(supply) FILTER (supply >= 25), max(supply)) AS n_available
FROM supplies JOIN (SELECT DISTINCT dept, district, seat FROM seats) USING (seat)
GROUP BY dept, district, theme
