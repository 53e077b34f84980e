-- An updated street table equals one that is computed from scratch.
-- uses: gold_street_compensation
SELECT * FROM gold_street_compensation
