WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
sizes AS (SELECT DISTINCT least(len(w), 10) AS size FROM texts WHERE is_item AND len(w) > 0),
stretches AS (
    SELECT is_item, id, size, unnest(range(1, len(w) - size + 2)) AS place,
        unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS words
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(w), 10)
),
hits AS (
    SELECT d.id, CAST(b.id AS VARCHAR) AS item, unnest(range(d.place, d.place + d.size)) AS place
    FROM stretches d JOIN stretches b USING (words)
    WHERE b.is_item AND NOT d.is_item
)
SELECT id AS doc_id, any_value(len(w)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
