-- The business totals for 2023, from the landed files instead of the loaded feeds.
-- uses: typed_closures, typed_businesses
WITH candidates AS (
    SELECT StreetClosureId, unnest([FromStreetName, ToStreetName]) AS StreetName,
        greatest(ClosureStartTimestamp::DATE, DATE '2023-01-01') AS starts,
        least(ClosureEndTimestamp::DATE, DATE '2023-12-31') AS ends
    FROM typed_closures
    WHERE FileId IS NOT NULL AND NOT Dropped
        AND ClosureEndTimestamp >= TIMESTAMP '2023-01-01' AND ClosureStartTimestamp <= TIMESTAMP '2023-12-31'
),
periods AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY StreetClosureId, StreetName ORDER BY starts, ends) = 1
),
streets AS (
    SELECT StreetName, count(DISTINCT closed) AS CompensatedDays
    FROM (SELECT StreetName, unnest(generate_series(least(starts, ends), greatest(starts, ends), INTERVAL 1 DAY)) AS closed
          FROM periods)
    GROUP BY StreetName
),
businesses AS (
    SELECT * FROM typed_businesses WHERE FileId IS NOT NULL AND NOT OnlyIds
    QUALIFY row_number() OVER (PARTITION BY BusinessId ORDER BY ImportDate DESC NULLS LAST, ObjectId DESC NULLS LAST) = 1
)
SELECT BusinessId, StreetName, Area, CompensatedDays,
    CompensatedDays * least(Area * 100, 10000) AS TotalCompensation,
    CASE WHEN Area > 0 THEN TotalCompensation / Area END AS CostPerArea,
    TotalCompensation / CompensatedDays AS AverageDailyCompensation
FROM businesses JOIN streets USING (StreetName)
