-- The status, feature count and error code of each business file.
-- uses: register_replies
SELECT file_id AS FileId,
    CASE WHEN reply IS NULL THEN 'invalid_json' WHEN features IS NULL THEN 'no_features'
         WHEN json_extract(reply, '$.exceededTransferLimit')::VARCHAR = 'true' THEN 'capped' ELSE 'ok' END AS Status,
    len(features) AS FeatureCount,
    CASE WHEN json_type(reply, '$.error.code') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(reply, '$.error.code') AS INTEGER) END AS ErrorCode
FROM register_replies
