-- Each business's payout by the written rules, beside the standard one.
-- uses: silver_closures, business_payouts
WITH periods AS (
    SELECT unnest([FromStreetName, ToStreetName]) AS StreetName,
        greatest(ClosureStartTimestamp::DATE, DATE '2023-01-01') AS starts,
        least(ClosureEndTimestamp::DATE, DATE '2023-12-31') AS ends
    FROM silver_closures WHERE ClosureStartTimestamp <= ClosureEndTimestamp
),
streets AS (
    SELECT StreetName, count(DISTINCT closed) AS closed_days
    FROM (SELECT StreetName, unnest(generate_series(starts, ends, INTERVAL 1 DAY)) AS closed FROM periods)
    GROUP BY ALL
)
SELECT BusinessId, StreetName, Area, coalesce(closed_days, 0) AS CompensatedDays,
    CASE WHEN NOT isnan(Area) THEN coalesce(closed_days, 0) * DailyAmount END AS TotalCompensation,
    coalesce(b.CompensatedDays, 0) AS StandardDays, coalesce(b.TotalCompensation, 0) AS StandardCompensation
FROM business_payouts b LEFT JOIN streets USING (StreetName)
WHERE Paid OR closed_days IS NOT NULL
