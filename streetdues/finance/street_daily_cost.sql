-- The businesses of each street name, and the sum of their daily amounts.
-- uses: silver_businesses
SELECT StreetName, count(*) AS Businesses, sum(Area) AS TotalBusinessArea,
    sum(least(Area * 100, 10000)) AS DailyCost
FROM silver_businesses
WHERE StreetName <> ''
GROUP BY ALL
