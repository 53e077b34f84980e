-- Each chosen period, once for every day that it covers.
-- uses: closure_street_periods
SELECT StreetClosureId, ClosedStreetName AS StreetName,
    unnest(generate_series(least(CompensationStartDate, CompensationEndDate),
        greatest(CompensationStartDate, CompensationEndDate), INTERVAL 1 DAY))::DATE AS ClosureDate
FROM closure_street_periods
