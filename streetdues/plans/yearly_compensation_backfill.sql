-- The business totals of 2022, 2023 and 2024, each year on its own.
-- uses: silver_closures, silver_businesses
WITH years AS (SELECT y AS Year, make_date(y, 1, 1) AS first_day, make_date(y, 12, 31) AS last_day
               FROM (VALUES (2022), (2023), (2024)) AS listed(y)),
candidates AS (
    SELECT Year, StreetClosureId, unnest([FromStreetName, ToStreetName]) AS StreetName,
        greatest(ClosureStartTimestamp::DATE, first_day) AS starts, least(ClosureEndTimestamp::DATE, last_day) AS ends
    FROM silver_closures JOIN years ON ClosureEndTimestamp >= first_day AND ClosureStartTimestamp <= last_day
),
periods AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY Year, StreetClosureId, StreetName ORDER BY starts, ends) = 1
),
streets AS (
    SELECT Year, StreetName, count(DISTINCT closed) AS CompensatedDays
    FROM (SELECT *, unnest(generate_series(least(starts, ends), greatest(starts, ends), INTERVAL 1 DAY)) AS closed
          FROM periods)
    GROUP BY ALL
)
SELECT Year, BusinessId, StreetName, Area, CompensatedDays,
    CompensatedDays * least(Area * 100, 10000) AS TotalCompensation,
    CASE WHEN Area > 0 THEN TotalCompensation / Area END AS CostPerArea,
    TotalCompensation / CompensatedDays AS AverageDailyCompensation
FROM silver_businesses JOIN streets USING (StreetName)
