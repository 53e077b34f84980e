-- Each street's daily cost, split evenly among the periods on that day and added up by their types.
-- uses: closures_in_period, period_days, closed_street_days, street_daily_cost
WITH types AS (
    SELECT * FROM (SELECT *, unnest([FromStreetName, ToStreetName]) AS Street FROM closures_in_period)
    QUALIFY row_number() OVER (
        PARTITION BY StreetClosureId, Street
        ORDER BY CompensationStartDate, CompensationEndDate, ClosureTypeName NULLS LAST) = 1
)
SELECT ClosureTypeName, count(DISTINCT row(t.StreetClosureId)) AS Closures, count(*) AS StreetDays,
    coalesce(sum(DailyCost / ClosureCount), 0) AS AttributedCost
FROM period_days d JOIN closed_street_days USING (StreetName, ClosureDate)
LEFT JOIN street_daily_cost USING (StreetName)
JOIN types t ON t.Street = d.StreetName AND t.StreetClosureId IS NOT DISTINCT FROM d.StreetClosureId
GROUP BY ALL
