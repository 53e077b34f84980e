-- Each business file with its JSON object and its list of features, where it has them.
WITH parsed AS (
    SELECT file_id, landed_at, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM business_files
)
SELECT file_id, landed_at,
    CASE WHEN json_type(document) = 'OBJECT' THEN document END AS reply,
    CASE WHEN json_type(document, '$.features') = 'ARRAY' THEN json_extract(document, '$.features[*]') END AS features
FROM parsed
