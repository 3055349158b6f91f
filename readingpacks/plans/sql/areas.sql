SELECT *, left(target_id, if(target_id < '97', 2, 3)) AS department
FROM (
    SELECT printf('%02d', number) AS target_id, 'department' AS kind
    FROM range(1, 975) AS numbers (number)
    WHERE number <= 95 OR number >= 971
    UNION
    SELECT postcode, 'postcode' FROM postal_communes WHERE length(postcode) = 5
)
