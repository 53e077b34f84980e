-- Every run of document words that is as long as some benchmark window, compared with all windows as text.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, is_item
    FROM (SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, text, true FROM benchmark)
),
windows AS (
    SELECT item_id, least(len(words), 13) AS size, array_to_string(words[place:place + 12], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS place
          FROM texts WHERE is_item AND len(words) > 0)
),
runs AS (
    SELECT doc_id, size, unnest(generate_series(1, len(words) - size + 1)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list(DISTINCT item_id ORDER BY item_id) FILTER (item_id IS NOT NULL) AS items
    FROM (SELECT *, unnest(generate_series(place, place + size - 1)) AS word FROM runs JOIN windows USING (phrase, size))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE NOT is_item
