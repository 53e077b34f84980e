-- Each street name with the lowest code that it reaches through shared codes.
-- uses: silver_closures
WITH RECURSIVE pairs AS (
    SELECT StreetName, code, count(*) AS n
    FROM (SELECT unnest([FromStreetName, ToStreetName]) AS StreetName, unnest([FromStreetCode, ToStreetCode]) AS code
          FROM silver_closures)
    GROUP BY ALL
),
reached AS (
    SELECT StreetName, code FROM pairs
    UNION
    SELECT r.StreetName, b.code FROM reached r JOIN pairs a ON r.code = a.code JOIN pairs b ON a.StreetName = b.StreetName
)
SELECT StreetName, Mentions, GroupCode, count(*) OVER (PARTITION BY GroupCode) AS GroupNames,
    first_value(StreetName) OVER (PARTITION BY GroupCode ORDER BY Mentions DESC, StreetName) AS MainName
FROM (SELECT StreetName, sum(n)::BIGINT AS Mentions FROM pairs GROUP BY ALL)
JOIN (SELECT StreetName, min(code) AS GroupCode FROM reached GROUP BY ALL) USING (StreetName)
