-- The three largest totals on each street and their share.
-- uses: gold_business_compensation
SELECT StreetName,
    (row_number() OVER (street ORDER BY round(TotalCompensation, 2) DESC, BusinessId NULLS FIRST))::INTEGER AS Position,
    BusinessId, Area, TotalCompensation,
    CASE WHEN sum(TotalCompensation) OVER street > 0 THEN TotalCompensation / sum(TotalCompensation) OVER street END
        AS StreetShare
FROM gold_business_compensation
WINDOW street AS (PARTITION BY StreetName)
QUALIFY Position <= 3
