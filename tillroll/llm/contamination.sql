WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT item_id, size, words[start:start + size - 1] AS phrase
    FROM (SELECT *, unnest(generate_series(1, len(words) - size + 1)) AS start FROM items)
    WHERE size > 0
), ahead AS (
    SELECT doc, start,
        list(word) OVER (PARTITION BY doc ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
), runs AS (
    SELECT doc, start, words[1:size] AS phrase FROM ahead, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (
        SELECT doc, item_id, unnest(range(start, start + size)) AS place
        FROM runs JOIN windows USING (phrase)
    )
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON docs.doc = hits.doc
