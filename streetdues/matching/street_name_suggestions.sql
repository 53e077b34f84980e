-- Unknown and known street names that are equal but for one code point.
-- uses: silver_closures, silver_businesses
WITH known AS (
    SELECT SuggestedName, count(*) AS Closures
    FROM (SELECT unnest(list_distinct([FromStreetName, ToStreetName])) AS SuggestedName FROM silver_closures)
    GROUP BY ALL
),
unknown AS (
    SELECT StreetName, count(*) AS Businesses FROM silver_businesses
    WHERE StreetName <> '' AND StreetName NOT IN (SELECT SuggestedName FROM known) GROUP BY ALL
),
-- levenshtein counts bytes, and one code point has up to four.
near AS (
    SELECT *, greatest(length(StreetName), length(SuggestedName)) AS longest
    FROM unknown JOIN known
        ON abs(length(StreetName) - length(SuggestedName)) <= 1 AND levenshtein(StreetName, SuggestedName) <= 4
)
SELECT DISTINCT StreetName, SuggestedName, Businesses, Closures
FROM (SELECT *, unnest(range(longest)) AS head FROM near)
WHERE left(StreetName, head) = left(SuggestedName, head)
    AND right(StreetName, longest - head - 1) = right(SuggestedName, longest - head - 1)
