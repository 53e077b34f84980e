-- The latest version of each business, with the batch in which that version first arrived.
-- uses: typed_businesses
SELECT * EXCLUDE (FileId, fetched_at, Origin, OnlyIds),
    CASE WHEN fetched_at < TIMESTAMP '2024-01-01' THEN 'initial'
         ELSE year(fetched_at) || 'Q' || quarter(fetched_at) END AS LastBatch
FROM typed_businesses
WHERE FileId IS NULL AND NOT OnlyIds
QUALIFY row_number() OVER (
    PARTITION BY BusinessId ORDER BY ImportDate DESC NULLS LAST, ObjectId DESC NULLS LAST, fetched_at) = 1
