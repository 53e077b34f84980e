-- All typed records in the loaded register pages.
-- uses: typed_businesses
SELECT * EXCLUDE (FileId, fetched_at, Origin, OnlyIds) FROM typed_businesses WHERE FileId IS NULL
