-- The versions that change a business's street, area, use or owner, with their validity.
-- uses: business_versions
WITH moments AS (
    SELECT *, row(StreetName, Area, Usage, MainOwnerId) AS state
    FROM business_versions
    WHERE BusinessId IS NOT NULL AND ImportDate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY BusinessId, ImportDate ORDER BY ObjectId DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY BusinessId ORDER BY ImportDate)
)
SELECT BusinessId, (row_number() OVER in_time)::INTEGER AS Revision, StreetName, Area, Usage, MainOwnerId,
    ImportDate AS ValidFrom, lead(ImportDate) OVER in_time AS ValidTo
FROM changes
WINDOW in_time AS (PARTITION BY BusinessId ORDER BY ImportDate)
