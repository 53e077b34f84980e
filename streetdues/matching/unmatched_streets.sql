-- The street names that only one of the two sides has.
-- uses: closed_street_days, silver_businesses
SELECT StreetName, CASE WHEN b.n IS NULL THEN 'closures_only' ELSE 'businesses_only' END AS Side,
    coalesce(c.n, 0) AS ClosedDays, coalesce(b.n, 0) AS Businesses
FROM (SELECT StreetName, count(*) AS n FROM closed_street_days GROUP BY ALL) c
FULL JOIN (SELECT StreetName, count(*) AS n FROM silver_businesses WHERE StreetName IS NOT NULL GROUP BY ALL) b
    USING (StreetName)
WHERE c.n IS NULL OR b.n IS NULL
