-- The ledger added up for each day of 2023, with the mean of the last seven days.
-- uses: closed_street_days, daily_ledger
WITH days AS (
    SELECT ClosureDate, coalesce(streets, 0) AS ClosedStreets, coalesce(businesses, 0) AS PaidBusinesses,
        coalesce(amount, 0) AS Cost
    FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS ClosureDate)
    LEFT JOIN (SELECT ClosureDate, count(*) AS streets FROM closed_street_days GROUP BY ALL) USING (ClosureDate)
    LEFT JOIN (SELECT ClosureDate, count(*) AS businesses, sum(DailyCompensation) AS amount FROM daily_ledger GROUP BY ALL)
        USING (ClosureDate)
)
SELECT *, avg(Cost) OVER (ORDER BY ClosureDate ROWS 6 PRECEDING) AS WeekAverageCost FROM days
