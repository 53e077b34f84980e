-- The zones of each day, by passing every street name on along the links to larger names.
-- uses: closures_in_period, silver_businesses
WITH RECURSIVE days AS (
    SELECT FromStreetName, ToStreetName, unnest(generate_series(least(CompensationStartDate, CompensationEndDate),
        greatest(CompensationStartDate, CompensationEndDate), INTERVAL 1 DAY))::DATE AS ClosureDate
    FROM closures_in_period
),
links AS (
    SELECT ClosureDate, FromStreetName AS StreetName, ToStreetName AS other FROM days
    UNION
    SELECT ClosureDate, ToStreetName, FromStreetName FROM days
),
reached AS (
    SELECT ClosureDate, StreetName, StreetName AS origin FROM links
    UNION
    SELECT ClosureDate, other, origin FROM reached JOIN links USING (ClosureDate, StreetName) WHERE origin < other
)
SELECT ClosureDate, FirstStreet, count(*) AS Streets, coalesce(sum(n), 0)::BIGINT AS Businesses
FROM (SELECT ClosureDate, StreetName, min(origin) AS FirstStreet FROM reached GROUP BY ALL)
LEFT JOIN (SELECT StreetName, count(*) AS n FROM silver_businesses GROUP BY ALL) USING (StreetName)
GROUP BY ClosureDate, FirstStreet
