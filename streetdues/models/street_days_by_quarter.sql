-- What the forecast starts from and is judged by: closed days in the first three quarters and the last.
-- uses: closed_street_days, business_payouts
SELECT StreetName, count(*) FILTER (quarter(ClosureDate) < 4) AS PastDays,
    count(*) FILTER (quarter(ClosureDate) = 4) AS ActualDays, coalesce(cost, 0) AS DailyCost
FROM closed_street_days
LEFT JOIN (SELECT StreetName, sum(DailyAmount) AS cost FROM business_payouts GROUP BY ALL) USING (StreetName)
GROUP BY StreetName, cost HAVING PastDays > 0
