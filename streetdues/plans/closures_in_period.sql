-- The closures that count for 2023, with their dates cut to that year.
-- uses: silver_closures
SELECT *,
    greatest(ClosureStartTimestamp::DATE, DATE '2023-01-01') AS CompensationStartDate,
    least(ClosureEndTimestamp::DATE, DATE '2023-12-31') AS CompensationEndDate
FROM silver_closures
WHERE ClosureEndTimestamp >= TIMESTAMP '2023-01-01' AND ClosureStartTimestamp <= TIMESTAMP '2023-12-31'
