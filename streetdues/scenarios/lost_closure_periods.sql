-- The candidate periods that were not chosen, and their days that no chosen period covers.
-- uses: candidate_periods, closure_street_periods, closed_street_days
WITH lost AS (
    SELECT DISTINCT c.StreetClosureId, c.ClosedStreetName,
        c.CompensationStartDate AS LostStartDate, c.CompensationEndDate AS LostEndDate,
        k.CompensationStartDate AS KeptStartDate, k.CompensationEndDate AS KeptEndDate
    FROM candidate_periods c JOIN closure_street_periods k
        ON c.StreetClosureId IS NOT DISTINCT FROM k.StreetClosureId AND c.ClosedStreetName = k.ClosedStreetName
    WHERE LostStartDate <> KeptStartDate OR LostEndDate <> KeptEndDate
),
lost_days AS (
    SELECT *, unnest(generate_series(least(LostStartDate, LostEndDate), greatest(LostStartDate, LostEndDate),
        INTERVAL 1 DAY))::DATE AS covered
    FROM lost
)
SELECT StreetClosureId, ClosedStreetName, LostStartDate, LostEndDate, KeptStartDate, KeptEndDate,
    count(*) - count(ClosureDate) AS UnpaidDays
FROM lost_days LEFT JOIN closed_street_days ON ClosedStreetName = StreetName AND covered = ClosureDate
GROUP BY ALL
