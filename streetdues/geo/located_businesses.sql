-- Every business with its payout, and whether it has a real position.
-- uses: business_payouts
SELECT *, coalesce(isfinite(XCoordinate) AND isfinite(YCoordinate) AND XCoordinate > 0 AND YCoordinate > 0, false)
    AS Located
FROM business_payouts
