-- uses: attribute_contributions
WITH RECURSIVE cells AS (
    SELECT dept, district, left(reference, 1) AS theme, count(*) AS n
    FROM attribute_contributions WHERE theme IN ('1', '2', '3', '4')
    GROUP BY ALL
), raked (step, dept, district, theme, n, weight) AS (
    SELECT 0, *, 1::DOUBLE FROM cells
    UNION ALL
    SELECT step + 1, dept, district, theme, n,
           halfway * sum(n) OVER (PARTITION BY theme) / sum(halfway * n) OVER (PARTITION BY theme)
    FROM (
        SELECT *, weight * (SELECT sum(n) / count(DISTINCT (dept, district)) FROM cells)
                  / sum(weight * n) OVER (PARTITION BY dept, district) AS halfway
        FROM raked WHERE step < 20
    )
)
SELECT dept, district, theme, n AS n_contributions, weight FROM raked WHERE step = 20
