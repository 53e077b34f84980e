-- The dates of each closure in 2023, once for either street.
-- uses: closures_in_period
SELECT StreetClosureId, unnest([FromStreetName, ToStreetName]) AS ClosedStreetName,
    CompensationStartDate, CompensationEndDate
FROM closures_in_period
