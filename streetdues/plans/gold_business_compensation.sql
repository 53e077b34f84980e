-- The ledger added up per business.
-- uses: daily_ledger
WITH totals AS (
    SELECT BusinessId, StreetName, Area, count(*) AS CompensatedDays,
        count(*) * min(DailyCompensation) AS TotalCompensation
    FROM daily_ledger GROUP BY ALL
)
SELECT *, CASE WHEN Area > 0 THEN TotalCompensation / Area END AS CostPerArea,
    TotalCompensation / CompensatedDays AS AverageDailyCompensation
FROM totals
