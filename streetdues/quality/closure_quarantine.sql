-- Each raw closure value that cleaning cannot use, with the reason.
-- uses: typed_closures
WITH cells AS (
    SELECT id AS RawId, Dropped,
        unnest(['id', 'id_rechov', 'me_k_rechov', 'ad_k_rechov', 'k_sug', 'k_sgira', 'tr_from', 'tr_to',
            'me_shem_rechov', 'ad_shem_rechov']) AS Field,
        unnest([id, id_rechov, me_k_rechov, ad_k_rechov, k_sug, k_sgira, tr_from, tr_to,
            me_shem_rechov, ad_shem_rechov]) AS RawValue,
        unnest([v IS NULL FOR v IN integers] || [v IS NULL FOR v IN times]) AS unread,
        unnest([false, false, FromStreetCode IS NULL, ToStreetCode IS NULL, false, false, false, false,
            FromStreetName IS NULL, ToStreetName IS NULL]) AS no_street
    FROM typed_closures WHERE FileId IS NULL
)
SELECT RawId, Field, RawValue,
    CASE WHEN unread AND RawValue IS NOT NULL
            THEN CASE WHEN Field IN ('tr_from', 'tr_to') THEN 'bad_time' ELSE 'bad_integer' END
         WHEN no_street THEN 'missing_street'
         WHEN Field = 'tr_from' AND RawValue IS NULL THEN 'missing_start' END AS Reason,
    Dropped AS RowDropped
FROM cells WHERE Reason IS NOT NULL
