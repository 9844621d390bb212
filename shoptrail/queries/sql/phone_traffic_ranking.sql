WITH ${shared/traffic}
SELECT phone, row_number() OVER ranked AS ranking, total_bytes, (sum(total_bytes) OVER ranked)::BIGINT AS running_bytes
FROM phone_totals WINDOW ranked AS (ORDER BY total_bytes DESC, phone)
