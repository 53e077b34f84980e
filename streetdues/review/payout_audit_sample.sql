-- The payouts that hold one of the money units 5,000,000, 15,000,000 and so on.
-- uses: gold_business_compensation
WITH running AS (
    SELECT *, (sum(Amount) OVER (ORDER BY BusinessId NULLS FIRST))::BIGINT AS RunningAmount
    FROM (SELECT BusinessId, StreetName, round(TotalCompensation)::BIGINT AS Amount
          FROM gold_business_compensation WHERE round(TotalCompensation) > 0)
),
points AS (SELECT unnest(generate_series(5000000, max(RunningAmount), 10000000)) AS point FROM running)
SELECT running.*, count(*) AS Hits
FROM running JOIN points ON point > RunningAmount - Amount AND point <= RunningAmount
GROUP BY ALL
