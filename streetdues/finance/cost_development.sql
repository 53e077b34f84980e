-- The closed days of 2023 worked out anew as of every month of arrival, and how they changed.
-- uses: typed_closures, street_daily_cost
WITH periods AS (
    SELECT date_trunc('month', landed_at)::DATE AS reported, StreetClosureId,
        unnest([FromStreetName, ToStreetName]) AS StreetName,
        greatest(ClosureStartTimestamp::DATE, DATE '2023-01-01') AS a,
        least(ClosureEndTimestamp::DATE, DATE '2023-12-31') AS b
    FROM typed_closures
    WHERE FileId IS NULL AND NOT Dropped
        AND ClosureEndTimestamp >= TIMESTAMP '2023-01-01' AND ClosureStartTimestamp <= TIMESTAMP '2023-12-31'
),
chosen AS (
    SELECT * FROM (SELECT DISTINCT reported AS LandingMonth FROM periods) JOIN periods ON reported <= LandingMonth
    QUALIFY row_number() OVER (PARTITION BY LandingMonth, StreetClosureId, StreetName ORDER BY a, b) = 1
),
known AS (
    SELECT LandingMonth, StreetName, count(DISTINCT day) AS days
    FROM (SELECT *, unnest(generate_series(least(a, b), greatest(a, b), INTERVAL 1 DAY)) AS day FROM chosen)
    GROUP BY ALL
),
changes AS (SELECT *, days - lag(days, 1, 0) OVER (PARTITION BY StreetName ORDER BY LandingMonth) AS added FROM known),
months AS (
    SELECT LandingMonth, sum(added)::BIGINT AS NewStreetDays, coalesce(sum(added * DailyCost), 0) AS NewCost
    FROM changes LEFT JOIN street_daily_cost USING (StreetName) WHERE added <> 0 GROUP BY 1
)
SELECT *, sum(NewCost) OVER (ORDER BY LandingMonth) AS KnownCost FROM months
