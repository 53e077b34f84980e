-- The paid businesses within 50 metres of each unpaid one.
-- uses: located_businesses
WITH placed AS (SELECT * FROM located_businesses WHERE Located AND BusinessId IS NOT NULL),
pairs AS (
    SELECT u.BusinessId, u.StreetName, p.BusinessId AS neighbour,
        round(sqrt((u.XCoordinate - p.XCoordinate) ** 2 + (u.YCoordinate - p.YCoordinate) ** 2), 6) AS distance
    FROM placed u JOIN placed p ON p.XCoordinate BETWEEN u.XCoordinate - 51 AND u.XCoordinate + 51
    WHERE p.Paid AND NOT u.Paid
)
SELECT BusinessId, StreetName, count(*) AS PaidNeighbours,
    first(neighbour ORDER BY distance, neighbour) AS NearestBusinessId, min(distance) AS NearestDistance
FROM pairs WHERE distance <= 50 GROUP BY ALL
