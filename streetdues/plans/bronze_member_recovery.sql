-- Every member of the attributes and the geometry of each feature, with its JSON type as sent.
-- uses: register_replies
WITH parts AS (
    SELECT file_id, place, Part, json_extract(feature, '$.' || Part) AS members
    FROM (SELECT *, unnest(['attributes', 'geometry']) AS Part
          FROM (SELECT file_id, generate_subscripts(features, 1) AS place, unnest(features) AS feature
                FROM register_replies))
),
sent AS (
    SELECT *, json_extract(members, '/' || replace(replace(Member, '~', '~0'), '/', '~1')) AS value
    FROM (SELECT *, unnest(list_distinct(json_keys(members))) AS Member FROM parts WHERE json_type(members) = 'OBJECT')
)
SELECT file_id AS FileId, place::INTEGER AS Position, Part, Member,
    CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS JsonType,
    CASE WHEN JsonType = 'number' THEN try_cast(value AS DOUBLE) END AS NumberValue,
    CASE WHEN JsonType NOT IN ('number', 'null') THEN json_extract_string(value, '$') END AS TextValue
FROM sent
