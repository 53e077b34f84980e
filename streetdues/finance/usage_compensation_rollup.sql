-- Businesses, totals and the effect of the cap by use and licence flag, with subtotals.
-- uses: business_payouts
SELECT CASE grouping(Usage, RequiresLicense) WHEN 0 THEN 'detail' WHEN 1 THEN 'usage' ELSE 'total' END AS Level,
    Usage, RequiresLicense, count(*) AS Businesses, count(*) FILTER (Paid) AS PaidBusinesses,
    coalesce(sum(TotalCompensation), 0) AS TotalCompensation,
    count(*) FILTER (Paid AND isfinite(Area) AND Area > 100) AS CappedBusinesses,
    coalesce(sum(CompensatedDays * (Area * 100 - 10000)) FILTER (isfinite(Area) AND Area > 100), 0) AS SavedByCap
FROM business_payouts GROUP BY ROLLUP (Usage, RequiresLicense)
