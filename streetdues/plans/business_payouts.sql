-- Every business with its daily amount and, if it is paid, its days and total.
-- uses: silver_businesses, gold_business_compensation
SELECT b.*, least(b.Area * 100, 10000) AS DailyAmount, g.CompensatedDays IS NOT NULL AS Paid,
    g.CompensatedDays, g.TotalCompensation
FROM silver_businesses b LEFT JOIN gold_business_compensation g ON b.BusinessId IS NOT DISTINCT FROM g.BusinessId
