-- All streets, numbered from the largest total down, with the running total.
-- uses: gold_street_compensation
SELECT row_number() OVER largest_first AS Position, *, sum(TotalCompensation) OVER largest_first AS RunningCompensation
FROM gold_street_compensation
WINDOW largest_first AS (ORDER BY round(TotalCompensation, 2) DESC, StreetName)
