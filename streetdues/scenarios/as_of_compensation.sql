-- The closed days of each business under the revision in force on each of them.
-- uses: business_history, closed_street_days
SELECT BusinessId, StreetName, count(*) AS CompensatedDays, sum(least(Area * 100, 10000)) AS TotalCompensation,
    min(ClosureDate) AS FirstPaidDate, max(ClosureDate) AS LastPaidDate
FROM business_history JOIN closed_street_days USING (StreetName)
WHERE (Revision = 1 OR ValidFrom::DATE <= ClosureDate) AND (ValidTo IS NULL OR ClosureDate < ValidTo::DATE)
GROUP BY ALL
