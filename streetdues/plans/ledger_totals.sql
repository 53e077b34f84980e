-- The gold business table, which plain SQL adds up from the ledger anyway.
-- uses: gold_business_compensation
SELECT * FROM gold_business_compensation
