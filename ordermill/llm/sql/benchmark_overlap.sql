WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, item_id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[n:n + size - 1], ' ')
            FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM split JOIN sizes ON doc_id IS NOT NULL OR size = least(len(words), 13)
), hit_words AS (
    SELECT d.doc_id, CAST(i.item_id AS varchar) AS item, unnest(range(d.place, d.place + d.size)) AS hit
    FROM runs d JOIN runs i USING (phrase)
    WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hit_words USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
