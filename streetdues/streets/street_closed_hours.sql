-- The closed hours and the peak of each street, by counting the ranges in force at every boundary.
-- uses: silver_closures
WITH phases AS (
    SELECT DISTINCT unnest([FromStreetName, ToStreetName]) AS StreetName, StreetClosureId,
        ClosureStartTimestamp, ClosureEndTimestamp
    FROM silver_closures WHERE ClosureStartTimestamp < ClosureEndTimestamp
),
ranges AS (
    SELECT StreetName, greatest(ClosureStartTimestamp, TIMESTAMP '2023-01-01') AS starts,
        least(ClosureEndTimestamp, TIMESTAMP '2024-01-01') AS ends
    FROM phases WHERE starts < ends
),
moments AS (
    SELECT *, lead(moment) OVER (PARTITION BY StreetName ORDER BY moment) AS next_moment
    FROM (SELECT DISTINCT StreetName, unnest([starts, ends]) AS moment FROM ranges)
),
covered AS (
    SELECT m.*, count(*) AS in_force
    FROM moments m JOIN ranges r ON m.StreetName = r.StreetName AND starts <= moment AND moment < ends
    GROUP BY ALL
)
SELECT StreetName, sum(epoch(next_moment) - epoch(moment)) / 3600 AS ClosedHours, max(in_force) AS PeakClosures,
    first(moment ORDER BY in_force DESC, moment) AS PeakFrom
FROM covered GROUP BY StreetName
