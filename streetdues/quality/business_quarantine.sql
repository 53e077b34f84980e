-- Each reason for which a record in the loaded register pages needs correcting.
-- uses: typed_businesses
WITH records AS (
    SELECT *, sqrt((GeometryX - XCoordinate) ^ 2 + (GeometryY - YCoordinate) ^ 2) AS metres,
        coalesce(XCoordinate > 0 AND YCoordinate > 0 AND isfinite(XCoordinate + YCoordinate), false) AS located
    FROM typed_businesses WHERE FileId IS NULL
)
SELECT Origin.page_id AS PageId, Origin.place AS Position, ObjectId, BusinessId,
    unnest(CASE WHEN OnlyIds THEN ['no_data'] ELSE list_distinct([
        CASE WHEN BusinessId IS NULL THEN 'missing_id' END,
        CASE WHEN Origin.date_import IS NULL THEN 'missing_time' WHEN ImportDate IS NULL THEN 'bad_time' END,
        CASE WHEN coalesce(StreetName, '') = '' THEN 'missing_street' END,
        CASE WHEN Area IS NULL THEN 'missing_area' WHEN Area <= 0 OR NOT isfinite(Area) THEN 'bad_area' END,
        CASE WHEN Origin.flag NOT IN (0, 1) THEN 'bad_flag' END,
        CASE WHEN NOT located THEN 'missing_position' END,
        CASE WHEN located AND metres > 10 AND NOT isnan(metres) THEN 'point_elsewhere' END
    ]) END) AS Reason
FROM records
