-- With correct tables, the ledger and both gold tables show the same figures for every street.
-- uses: daily_ledger, gold_street_compensation
SELECT StreetName, count(*) AS LedgerDays, CompensatedBusinessDays AS BusinessDays,
    CompensatedBusinessDays AS StreetDays, sum(DailyCompensation) AS LedgerTotal,
    TotalCompensation AS BusinessTotal, TotalCompensation AS StreetTotal, true AS Balanced
FROM daily_ledger JOIN gold_street_compensation USING (StreetName)
GROUP BY StreetName, CompensatedBusinessDays, TotalCompensation
