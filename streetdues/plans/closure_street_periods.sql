-- The earliest period of each closure id and street.
-- uses: candidate_periods
SELECT * FROM candidate_periods
QUALIFY row_number() OVER (
    PARTITION BY StreetClosureId, ClosedStreetName ORDER BY CompensationStartDate, CompensationEndDate) = 1
