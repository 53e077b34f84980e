-- The payouts that differ between the feeds as they were at the end of 2023 and as they are now.
-- uses: typed_closures, typed_businesses, gold_business_compensation
WITH candidates AS (
    SELECT StreetClosureId, unnest([FromStreetName, ToStreetName]) AS StreetName,
        greatest(ClosureStartTimestamp::DATE, DATE '2023-01-01') AS starts,
        least(ClosureEndTimestamp::DATE, DATE '2023-12-31') AS ends
    FROM typed_closures
    WHERE landed_at < TIMESTAMP '2024-01-01' AND NOT Dropped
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
    SELECT * FROM typed_businesses WHERE fetched_at < TIMESTAMP '2024-01-01' AND NOT OnlyIds
    QUALIFY row_number() OVER (PARTITION BY BusinessId ORDER BY ImportDate DESC NULLS LAST, ObjectId DESC NULLS LAST) = 1
),
earlier AS (
    SELECT BusinessId, StreetName, CompensatedDays, CompensatedDays * least(Area * 100, 10000) AS TotalCompensation
    FROM businesses JOIN streets USING (StreetName)
)
SELECT coalesce(n.BusinessId, o.BusinessId) AS BusinessId,
    CASE WHEN o.StreetName IS NULL THEN 'added' WHEN n.StreetName IS NULL THEN 'removed' ELSE 'changed' END AS Change,
    o.StreetName AS OldStreetName, n.StreetName AS NewStreetName,
    o.CompensatedDays AS OldDays, n.CompensatedDays AS NewDays,
    o.TotalCompensation AS OldTotal, n.TotalCompensation AS NewTotal,
    round(coalesce(NewTotal, 0) - coalesce(OldTotal, 0), 2) AS Difference
FROM earlier o FULL JOIN gold_business_compensation n ON o.BusinessId IS NOT DISTINCT FROM n.BusinessId
WHERE OldStreetName IS DISTINCT FROM NewStreetName OR OldDays <> NewDays OR round(OldTotal, 2) <> round(NewTotal, 2)
