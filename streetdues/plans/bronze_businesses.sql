-- The typed members of each feature in the accepted business files.
-- uses: register_replies
WITH elements AS (
    SELECT file_id, generate_subscripts(features, 1) AS place, unnest(features) AS feature FROM register_replies
),
members AS (
    SELECT file_id, place,
        [CASE WHEN json_type(v) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(v, '$') END
         FOR v IN json_extract(feature, [
            '$.attributes.OBJECTID', '$.attributes.date_import', '$.attributes.id_esek', '$.attributes.ms_bayit',
            '$.attributes.ms_mezahe_machzik_rashi', '$.attributes.shem_machzik_rashi', '$.attributes.shem_rechov',
            '$.attributes.shetach', '$.attributes.shimush', '$.attributes.sw_taun_rishui', '$.attributes.tr_hakama',
            '$.attributes.x_coord', '$.attributes.y_coord', '$.geometry.x', '$.geometry.y'])] AS texts
    FROM elements
),
typed AS (
    SELECT *,
        [CASE WHEN regexp_matches(v, '\d') THEN try_cast(v AS DOUBLE) END FOR v IN texts] AS numbers,
        [CASE WHEN try_cast(v AS DOUBLE) % 1 = 0 THEN try_cast(v AS BIGINT) END FOR v IN texts] AS wholes
    FROM members
)
SELECT file_id AS FileId, place::INTEGER AS Position, wholes[1] AS OBJECTID, texts[2] AS date_import,
    wholes[3] AS id_esek, texts[4] AS ms_bayit, texts[5] AS ms_mezahe_machzik_rashi,
    texts[6] AS shem_machzik_rashi, texts[7] AS shem_rechov, numbers[8] AS shetach, texts[9] AS shimush,
    wholes[10] AS sw_taun_rishui, wholes[11] AS tr_hakama, numbers[12] AS x_coord, numbers[13] AS y_coord,
    numbers[14] AS geometry_x, numbers[15] AS geometry_y
FROM typed
