-- Each street's daily cost, split evenly among the closures on that day and added up per closure.
-- uses: period_days, closed_street_days, business_payouts
SELECT StreetClosureId, count(DISTINCT StreetName) AS Streets, count(*) AS StreetDays,
    coalesce(sum(cost / ClosureCount), 0) AS AttributedCost,
    coalesce(sum(cost) FILTER (ClosureCount = 1), 0) AS SoleCost
FROM period_days JOIN closed_street_days USING (StreetName, ClosureDate)
LEFT JOIN (SELECT StreetName, sum(DailyAmount) AS cost FROM business_payouts GROUP BY ALL) USING (StreetName)
GROUP BY StreetClosureId
