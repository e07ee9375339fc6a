-- The words of each document that lie in a window of a benchmark item, and the items met.
WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id, text, true AS is_item FROM benchmark
    )
),
windows AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([words[i : i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
),
words AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts WHERE NOT is_item
),
stretches AS (
    SELECT doc_id, start, ahead[:size] AS phrase
    FROM (
        SELECT doc_id, start, list(word) OVER (
                   PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
               ) AS ahead
        FROM words
    ), (SELECT DISTINCT width AS size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM stretches JOIN windows USING (phrase), unnest(range(start, start + width)) AS hit(place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= n_words, false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
