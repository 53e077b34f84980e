-- The row of each closure record that landed last, and when the record first landed.
-- uses: typed_closures
SELECT ObjectId, StreetClosureId, FromStreetCode, FromStreetName, ToStreetCode, ToStreetName,
    ClosureStartTimestamp, ClosureEndTimestamp, ClosureTypeId, ClosureTypeName, ClosureCode,
    ClosureDescription, NightClosureRaw,
    landed_at AS LandedAt, min(landed_at) OVER (PARTITION BY ObjectId) AS FirstLandedAt
FROM typed_closures
WHERE FileId IS NULL AND NOT Dropped AND ObjectId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ObjectId
    ORDER BY landed_at DESC, ClosureEndTimestamp DESC NULLS LAST, ClosureStartTimestamp DESC NULLS LAST,
        -- Rows that tie on all three times are told apart by their other columns.
        StreetClosureId DESC, FromStreetCode DESC, FromStreetName DESC, ToStreetCode DESC, ToStreetName DESC,
        ClosureTypeId DESC, ClosureTypeName DESC, ClosureCode DESC, ClosureDescription DESC, NightClosureRaw DESC) = 1
