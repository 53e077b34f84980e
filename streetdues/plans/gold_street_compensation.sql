-- The business totals added up per street.
-- uses: gold_business_compensation
WITH totals AS (
    SELECT StreetName, count(DISTINCT BusinessId) AS AffectedBusinesses, sum(Area) AS TotalBusinessArea,
        sum(CompensatedDays)::BIGINT AS CompensatedBusinessDays, sum(TotalCompensation) AS TotalCompensation
    FROM gold_business_compensation GROUP BY StreetName
)
SELECT *, CASE WHEN TotalBusinessArea > 0 THEN TotalCompensation / TotalBusinessArea END AS CostPerArea,
    TotalCompensation / nullif(AffectedBusinesses, 0) AS AverageCompensationPerBusiness
FROM totals
