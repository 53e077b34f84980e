-- The paid businesses added up per owner, under the owner's most frequent name.
-- uses: business_payouts
WITH owned AS (
    SELECT *, nullif(MainOwnerId, '') AS owner_id,
        CASE WHEN owner_id IS NOT NULL THEN nullif(MainOwnerName, '') END AS owner_name
    FROM business_payouts WHERE Paid
)
SELECT owner_id AS MainOwnerId, first(owner_name ORDER BY frequency DESC, owner_name) AS MainOwnerName,
    count(*) AS Businesses, count(DISTINCT StreetName) AS Streets,
    sum(CompensatedDays)::BIGINT AS CompensatedBusinessDays, sum(TotalCompensation) AS TotalCompensation
FROM (SELECT *, count(owner_name) OVER (PARTITION BY owner_id, owner_name) AS frequency FROM owned)
GROUP BY owner_id
