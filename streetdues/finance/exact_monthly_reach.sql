-- The exact counts that the sketches of the reach report estimate.
-- uses: closed_street_days, silver_businesses
SELECT Period, count(*) AS BusinessDays, count(DISTINCT BusinessId) AS Businesses,
    count(DISTINCT nullif(MainOwnerId, '')) AS Owners, count(DISTINCT StreetName) AS Streets
FROM (SELECT BusinessId, MainOwnerId, StreetName,
          unnest([strftime(ClosureDate, '%Y-%m'), '2023Q' || quarter(ClosureDate), '2023']) AS Period
      FROM silver_businesses JOIN closed_street_days USING (StreetName))
GROUP BY Period
