-- The latest version of each business.
-- uses: business_versions
SELECT * FROM business_versions
QUALIFY row_number() OVER (PARTITION BY BusinessId ORDER BY ImportDate DESC NULLS LAST, ObjectId DESC NULLS LAST) = 1
