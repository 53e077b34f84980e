-- The closed days of each street, with the number of periods that cover them.
-- uses: period_days
SELECT StreetName, ClosureDate, count(*) AS ClosureCount FROM period_days GROUP BY ALL
