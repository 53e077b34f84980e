-- The businesses with more closed days under the normal form of their street than under its exact name.
-- uses: closed_street_days, business_payouts
WITH forms AS (
    SELECT StreetName, lower(trim(regexp_replace(regexp_replace(StreetName, '[\x{200E}\x{200F}]', '', 'g'),
        '[ \t\x{A0}-]+', ' ', 'g'), ' ')) AS NormalizedName
    FROM (SELECT StreetName FROM closed_street_days UNION SELECT StreetName FROM business_payouts)
),
merged AS (
    SELECT NormalizedName, count(DISTINCT ClosureDate) AS NormalizedDays
    FROM closed_street_days JOIN forms USING (StreetName) WHERE NormalizedName <> '' GROUP BY ALL
)
SELECT BusinessId, StreetName, NormalizedName, coalesce(CompensatedDays, 0) AS ExactDays, NormalizedDays,
    (NormalizedDays - ExactDays) * DailyAmount AS ExtraCompensation
FROM business_payouts JOIN forms USING (StreetName) JOIN merged USING (NormalizedName)
WHERE NormalizedDays > ExactDays
