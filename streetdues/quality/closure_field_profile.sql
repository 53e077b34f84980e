-- Counts and the commonest value for each column of the raw closure feed.
WITH cells AS (
    SELECT lower(name) AS Field, v, count(v) OVER (PARTITION BY name, v) AS frequency
    FROM raw_closures UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (landed_at))))
),
fields AS (
    SELECT unnest(['id', 'id_rechov', 'me_k_rechov', 'me_shem_rechov', 'ad_k_rechov', 'ad_shem_rechov', 'tr_from',
        'tr_to', 'k_sug', 't_sug', 'k_sgira', 'shaot', 'sw_laila']) AS Field
)
SELECT Field, count(frequency) AS RowCount, count(frequency) - count(v) AS "Nulls",
    count(*) FILTER (trim(v, ' ') = '') AS Blanks, count(*) FILTER (trim(v, ' ') = '0') AS Zeros,
    count(*) FILTER (starts_with(v, ' ') OR ends_with(v, ' ')) AS Padded,
    count(DISTINCT v) AS DistinctValues, max(length(v))::INTEGER AS MaxLength,
    first(v ORDER BY frequency DESC, v) AS TopValue, nullif(max(frequency), 0) AS TopCount
FROM fields LEFT JOIN cells USING (Field) GROUP BY Field
