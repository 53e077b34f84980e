-- One priced row per business and closed day of its street.
-- uses: silver_businesses, closed_street_days
SELECT BusinessId, StreetName, Area, ClosureDate, least(Area * 100, 10000) AS DailyCompensation
FROM silver_businesses JOIN closed_street_days USING (StreetName)
