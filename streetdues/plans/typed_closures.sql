-- Every closure line with its typed values: the loaded feed (FileId is null) and the landed files.
-- uses: bronze_closures
WITH lines AS (
    SELECT NULL::BIGINT AS FileId, * FROM raw_closures
    UNION ALL
    SELECT *, NULL::TIMESTAMP FROM bronze_closures
),
parsed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(v, '[ \t-\r]*[+-]?[0-9]+[ \t-\r]*') THEN try_cast(v AS INTEGER) END
         FOR v IN [id, id_rechov, me_k_rechov, ad_k_rechov, k_sug, k_sgira]] AS integers,
        [CASE WHEN regexp_full_match(v, '\d\d/\d\d/\d{4} ([01]?\d|2[0-3]):\d\d') AND v[7:10] <> '0000'
              THEN try_strptime(v, '%d/%m/%Y %H:%M') END
         FOR v IN [tr_from, tr_to]] AS times,
        [nullif(trim(v, ' '), '') FOR v IN [me_shem_rechov, ad_shem_rechov, t_sug, shaot, sw_laila]] AS texts
    FROM lines
)
SELECT *,
    integers[1] AS ObjectId,
    integers[2] AS StreetClosureId,
    nullif(integers[3], 0) AS FromStreetCode,
    nullif(texts[1], '0') AS FromStreetName,
    nullif(integers[4], 0) AS ToStreetCode,
    nullif(texts[2], '0') AS ToStreetName,
    times[1] AS ClosureStartTimestamp,
    coalesce(times[2], times[1]) AS ClosureEndTimestamp,
    integers[5] AS ClosureTypeId,
    texts[3] AS ClosureTypeName,
    integers[6] AS ClosureCode,
    texts[4] AS ClosureDescription,
    texts[5] AS NightClosureRaw,
    FromStreetCode IS NULL OR FromStreetName IS NULL OR ToStreetCode IS NULL OR ToStreetName IS NULL AS Dropped
FROM parsed
