WITH texts AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
        UNION ALL
        SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
    )
), item_windows AS (
    SELECT item_id, width, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM (SELECT *, least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0)
), document_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first_word, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width FROM texts WHERE NOT is_item)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
        FROM document_windows JOIN item_windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
