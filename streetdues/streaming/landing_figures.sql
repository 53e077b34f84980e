-- The volume, faults and delays of the closure feed per day of arrival.
-- uses: typed_closures
SELECT landed_at::DATE AS LandingDate, count(*) AS Received, count(*) FILTER (Dropped) AS Rejected,
    count(*) FILTER (NOT Dropped AND ClosureEndTimestamp < ClosureStartTimestamp) AS Inverted,
    count(*) FILTER (NOT Dropped AND delay > 0) AS Late,
    (max(delay) FILTER (NOT Dropped AND delay > 0))::INTEGER AS MaxDaysLate
FROM (SELECT *, landed_at::DATE - ClosureStartTimestamp::DATE AS delay FROM typed_closures WHERE FileId IS NULL)
GROUP BY LandingDate
