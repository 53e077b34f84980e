-- The typed lines of the loaded closure feed that name both streets.
-- uses: typed_closures
SELECT ObjectId, StreetClosureId, FromStreetCode, FromStreetName, ToStreetCode, ToStreetName,
    ClosureStartTimestamp, ClosureEndTimestamp, ClosureTypeId, ClosureTypeName, ClosureCode,
    ClosureDescription, NightClosureRaw
FROM typed_closures
WHERE FileId IS NULL AND NOT Dropped
