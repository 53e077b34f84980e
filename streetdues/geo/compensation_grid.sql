-- Businesses and totals per cell of 250 metres.
-- uses: located_businesses
SELECT (CASE WHEN Located THEN floor(XCoordinate / 250) END)::BIGINT AS CellX,
    (CASE WHEN Located THEN floor(YCoordinate / 250) END)::BIGINT AS CellY,
    count(*) AS Businesses, count(*) FILTER (Paid) AS PaidBusinesses,
    count(DISTINCT StreetName) FILTER (Paid) AS PaidStreets, coalesce(sum(TotalCompensation), 0) AS TotalCompensation
FROM located_businesses GROUP BY CellX, CellY
