-- The lines of both gold tables under shared column names.
-- uses: gold_business_compensation, gold_street_compensation
SELECT 'business' AS Export, BusinessId, StreetName, Area, CompensatedDays AS Days, TotalCompensation, CostPerArea
FROM gold_business_compensation
UNION ALL
SELECT 'street', NULL, StreetName, TotalBusinessArea, CompensatedBusinessDays, TotalCompensation, CostPerArea
FROM gold_street_compensation
