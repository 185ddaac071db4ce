-- The words of each document that lie in a window of a benchmark item, and those items.
WITH texts AS (
    SELECT doc_id, item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark)
), starts AS (
    SELECT doc_id, item_id, words, unnest(range(1, len(words) + 1)) AS start FROM texts
), windows AS (
    SELECT item_id::TEXT AS item, least(10, len(words)) AS width, array_to_string(words[start:start + 9], ' ') AS phrase
    FROM starts
    WHERE item_id IS NOT NULL AND start <= greatest(1, len(words) - 9)
), phrases AS (
    SELECT doc_id, start, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM starts, (SELECT DISTINCT width FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS word FROM phrases JOIN windows USING (width, phrase)
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts
LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
