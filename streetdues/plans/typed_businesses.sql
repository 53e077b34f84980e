-- Every register record with its typed values: the loaded pages (FileId is null) and the landed files.
-- uses: bronze_businesses
WITH records AS (
    SELECT page_id, fetched_at, place::INTEGER AS Position, unnest(feature.attributes),
        feature.geometry.x AS geometry_x, feature.geometry.y AS geometry_y
    FROM (
        SELECT page_id, fetched_at, generate_subscripts(features, 1) AS place, unnest(features) AS feature
        FROM business_pages
    )
    UNION ALL BY NAME
    SELECT * FROM bronze_businesses
),
dated AS (SELECT *, floor((tr_hakama // 1000) / 86400) AS founded FROM records)
SELECT FileId, fetched_at,
    {'page_id': page_id, 'place': Position, 'date_import': date_import, 'flag': sw_taun_rishui} AS Origin,
    objectid AS ObjectId,
    CASE WHEN regexp_full_match(date_import, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):\d\d:[0-5]\d') AND date_import[7:10] <> '0000'
         THEN try_strptime(date_import, '%d/%m/%Y %H:%M:%S') END AS ImportDate,
    id_esek AS BusinessId,
    trim(ms_bayit, ' ') AS HouseNumber,
    trim(ms_mezahe_machzik_rashi, ' ') AS MainOwnerId,
    trim(shem_machzik_rashi, ' ') AS MainOwnerName,
    trim(shem_rechov, ' ') AS StreetName,
    shetach AS Area,
    trim(shimush, ' ') AS Usage,
    try_cast(sw_taun_rishui AS INTEGER) AS RequiresLicense,
    DATE '1970-01-01' + (CASE WHEN tr_hakama <> 0 AND founded BETWEEN -719162 AND 2932896 THEN founded END)::INTEGER
        AS EstablishmentDate,
    x_coord AS XCoordinate, y_coord AS YCoordinate, geometry_x AS GeometryX, geometry_y AS GeometryY,
    ImportDate IS NULL AND EstablishmentDate IS NULL
        AND coalesce(HouseNumber, MainOwnerName, StreetName, Usage) IS NULL
        AND coalesce(Area, RequiresLicense, XCoordinate, YCoordinate, GeometryX, GeometryY) IS NULL AS OnlyIds
FROM dated
