-- Pairs of a name and a code in which each is mostly mentioned with something else.
-- uses: silver_closures
WITH mentions AS (
    SELECT unnest([FromStreetName, ToStreetName]) AS StreetName, unnest([FromStreetCode, ToStreetCode]) AS Code
    FROM silver_closures
),
pairs AS (SELECT StreetName, Code, count(*) AS Mentions FROM mentions GROUP BY ALL)
SELECT *,
    first(Code) OVER (PARTITION BY StreetName ORDER BY Mentions DESC, Code) AS UsualCode,
    first(StreetName) OVER (PARTITION BY Code ORDER BY Mentions DESC, StreetName) AS UsualName
FROM pairs
QUALIFY Code <> UsualCode AND StreetName <> UsualName
