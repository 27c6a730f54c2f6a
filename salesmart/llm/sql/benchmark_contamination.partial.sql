WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest(list_transform(range(len(words) - width + 1),
                  lambda i: array_to_string(words[i + 1:i + width], ' '))) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), placed AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split WHERE NOT is_item
), phrases AS (
    SELECT doc_id, place, width, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, width ORDER BY place
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS phrase
    FROM placed, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(place, place + width)) AS hit
    FROM phrases JOIN windows USING (width, phrase)
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found ON doc_id = id
WHERE NOT is_item
