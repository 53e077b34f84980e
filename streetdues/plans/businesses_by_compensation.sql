-- All paid businesses, numbered from the largest total down.
-- uses: gold_business_compensation
SELECT row_number() OVER (ORDER BY round(TotalCompensation, 2) DESC, BusinessId NULLS FIRST) AS Position, *
FROM gold_business_compensation
