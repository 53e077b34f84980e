-- The ledger days that fall under each reason for doubt, per business.
-- uses: silver_businesses, closed_street_days
WITH doubted AS (
    SELECT BusinessId, StreetName, Area, unnest([
        CASE WHEN BusinessId IS NULL THEN 'null_id' END,
        CASE WHEN Area IS NULL OR isnan(Area) THEN 'unknown_area' WHEN Area = 0 THEN 'zero_area'
             WHEN Area < 0 THEN 'negative_area' END,
        CASE WHEN ClosureDate < EstablishmentDate THEN 'before_establishment' END]) AS Reason
    FROM silver_businesses JOIN closed_street_days USING (StreetName)
)
SELECT BusinessId, Reason, StreetName, count(*) AS Days, sum(least(Area * 100, 10000)) AS Amount
FROM doubted WHERE Reason IS NOT NULL GROUP BY ALL
