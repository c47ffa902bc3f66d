WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT item_id, least(len(words), 13) AS width,
        array_to_string(words[place : place + width - 1], ' ') AS content
    FROM split, range(1, greatest(len(words) - 13, 0) + 2) AS places(place)
    WHERE doc_id IS NULL AND len(words) > 0
), document_windows AS (
    SELECT doc_id, place, array_to_string(words[place : place + width - 1], ' ') AS content
    FROM split, (SELECT DISTINCT width FROM item_windows), range(1, len(words) - width + 2) AS places(place)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM document_windows JOIN item_windows USING (content)
), findings AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN findings USING (doc_id)
WHERE doc_id IS NOT NULL
