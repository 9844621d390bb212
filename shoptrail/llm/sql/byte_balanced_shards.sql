-- Sizes, shards and slots, for distinct ids.
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents
), cut AS (
    SELECT doc_id, size,
           (sum(size) OVER (ORDER BY doc_id) - size + size // 2) // ((sum(size) OVER () + 23) // 24) AS shard
    FROM sized
)
SELECT doc_id, size, shard::INT AS shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM cut
