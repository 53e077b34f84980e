-- The businesses, streets, days and money under each policy.
-- uses: silver_closures, silver_businesses
WITH candidates AS (
    SELECT policy_id, all_periods, StreetClosureId, unnest([FromStreetName, ToStreetName]) AS StreetName,
        greatest(ClosureStartTimestamp::DATE, first_day) AS starts, least(ClosureEndTimestamp::DATE, last_day) AS ends
    FROM silver_closures JOIN compensation_policies
        ON ClosureEndTimestamp >= first_day AND ClosureStartTimestamp::DATE <= last_day
    WHERE first_day <= last_day AND (whole_last_day OR ClosureStartTimestamp <= last_day)
        AND NOT (drop_inverted AND ClosureEndTimestamp < ClosureStartTimestamp)
),
periods AS (
    SELECT * FROM candidates
    QUALIFY all_periods OR row_number() OVER (PARTITION BY policy_id, StreetClosureId, StreetName ORDER BY starts, ends) = 1
),
streets AS (
    SELECT policy_id, StreetName, count(DISTINCT closed) AS closed_days
    FROM (SELECT *, unnest(generate_series(least(starts, ends), greatest(starts, ends), INTERVAL 1 DAY)) AS closed
          FROM periods)
    GROUP BY ALL
)
SELECT policy_id AS PolicyId, policy_name AS PolicyName, count(StreetName) AS Businesses,
    count(DISTINCT StreetName) AS Streets, coalesce(sum(closed_days), 0)::BIGINT AS CompensatedBusinessDays,
    coalesce(sum(closed_days * least(Area * area_rate, daily_cap)) FILTER (pay_unknown_area OR NOT isnan(Area)), 0)
        AS TotalCompensation
FROM compensation_policies LEFT JOIN (streets JOIN silver_businesses USING (StreetName)) USING (policy_id)
GROUP BY policy_id, policy_name
