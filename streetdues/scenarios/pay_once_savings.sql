-- The closure days that match each paid business, and the cost of those beyond one per day.
-- uses: period_days, business_payouts
WITH matches AS (
    SELECT StreetName, count(DISTINCT row(StreetClosureId)) AS MatchedClosures, count(*) AS MatchedDays
    FROM period_days GROUP BY ALL
)
SELECT BusinessId, StreetName, MatchedClosures, MatchedDays, CompensatedDays,
    (MatchedDays - CompensatedDays) * DailyAmount AS AvoidedCompensation
FROM business_payouts JOIN matches USING (StreetName)
