WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, NULL, item_id::VARCHAR, text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_id, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM split WHERE row_id IS NULL AND len(words) > 0
), runs AS (
    SELECT row_id, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM split, (SELECT DISTINCT width FROM windows) WHERE row_id IS NOT NULL
), hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit,
           list_sort(list(DISTINCT item_id) FILTER (item_id IS NOT NULL)) AS items
    FROM (SELECT row_id, item_id, unnest(range(start, start + width)) AS place FROM runs JOIN windows USING (phrase))
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_id)
WHERE row_id IS NOT NULL
