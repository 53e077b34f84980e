-- The owners and addresses that several paid businesses share.
-- uses: business_payouts
SELECT MainOwnerId, StreetName, HouseNumber, count(*) AS Businesses, min(BusinessId) AS FirstBusinessId,
    sum(p.TotalCompensation) AS TotalCompensation,
    round(sum(p.TotalCompensation) - max(p.TotalCompensation), 2) AS ExcessCompensation
FROM business_payouts p WHERE Paid AND MainOwnerId <> '' AND HouseNumber <> ''
GROUP BY ALL HAVING count(*) > 1
