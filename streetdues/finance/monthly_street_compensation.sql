-- The ledger added up per street and month, with the running total.
-- uses: daily_ledger
WITH months AS (
    SELECT StreetName, date_trunc('month', ClosureDate)::DATE AS Month, count(DISTINCT ClosureDate) AS ClosedDays,
        count(*) AS CompensatedBusinessDays, sum(DailyCompensation) AS Compensation
    FROM daily_ledger GROUP BY ALL
)
SELECT *, sum(Compensation) OVER (PARTITION BY StreetName ORDER BY Month) AS YearToDate FROM months
