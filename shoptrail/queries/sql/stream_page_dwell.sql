WITH ${shared/dwells}
SELECT page_id, count(*) AS dwells, sum(dwell_ms)::BIGINT AS total_dwell_ms, max(dwell_ms) AS max_dwell_ms
FROM dwells WHERE dwell_ms IS NOT NULL GROUP BY ALL
