-- The number of closure lines and register records with each outcome.
-- uses: typed_closures, typed_businesses, business_versions, business_payouts
WITH judged AS (
    SELECT CASE WHEN Dropped THEN 'missing_street' WHEN ClosureStartTimestamp IS NULL THEN 'missing_start'
        WHEN ClosureEndTimestamp >= TIMESTAMP '2023-01-01' AND ClosureStartTimestamp <= TIMESTAMP '2023-12-31'
            THEN 'in_period'
        WHEN ClosureStartTimestamp > TIMESTAMP '2023-12-31' AND ClosureStartTimestamp < TIMESTAMP '2024-01-01'
            THEN 'last_day'
        ELSE 'outside_period' END AS found
    FROM typed_closures WHERE FileId IS NULL
    UNION ALL
    SELECT 'empty' FROM typed_businesses WHERE FileId IS NULL AND OnlyIds
    UNION ALL
    (SELECT 'superseded' FROM business_versions QUALIFY row_number() OVER (PARTITION BY BusinessId) > 1)
    UNION ALL
    SELECT CASE WHEN Paid THEN 'paid' ELSE 'unpaid' END FROM business_payouts
),
outcomes AS (
    SELECT 'closures' AS Feed,
        unnest(['missing_street', 'missing_start', 'in_period', 'last_day', 'outside_period']) AS Outcome
    UNION ALL
    SELECT 'businesses', unnest(['empty', 'superseded', 'paid', 'unpaid'])
)
SELECT Feed, Outcome, count(found) AS Records FROM outcomes LEFT JOIN judged ON Outcome = found GROUP BY ALL
