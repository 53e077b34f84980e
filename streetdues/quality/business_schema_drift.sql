-- How often, and since when, each attribute came in each JSON type.
-- uses: register_replies
WITH objects AS (
    SELECT file_id, landed_at, json_extract(feature, '$.attributes') AS attributes,
        ['OBJECTID', 'date_import', 'id_esek', 'ms_bayit', 'ms_mezahe_machzik_rashi', 'shem_machzik_rashi',
         'shem_rechov', 'shetach', 'shimush', 'sw_taun_rishui', 'tr_hakama', 'x_coord', 'y_coord'] AS expected
    FROM (SELECT file_id, landed_at, unnest(features) AS feature FROM register_replies)
    WHERE json_type(feature, '$.attributes') = 'OBJECT'
),
members AS (
    SELECT *, unnest(list_distinct(expected || json_keys(attributes))) AS Attribute FROM objects
)
SELECT Attribute,
    CASE coalesce(json_type(attributes, '/' || replace(replace(Attribute, '~', '~0'), '/', '~1')), 'absent')
        WHEN 'absent' THEN 'absent' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS JsonType,
    list_contains(expected, Attribute) AS Known,
    count(*) AS Features, count(DISTINCT file_id) AS Files, min(landed_at) AS FirstLandedAt
FROM members GROUP BY ALL
