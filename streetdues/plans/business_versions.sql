-- The records in the loaded register pages that hold more than ids.
-- uses: typed_businesses
SELECT * EXCLUDE (FileId, fetched_at, Origin, OnlyIds) FROM typed_businesses
WHERE FileId IS NULL AND NOT OnlyIds
