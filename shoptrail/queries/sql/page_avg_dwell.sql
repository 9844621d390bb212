WITH ${shared/dwells}
SELECT page_id, count(*) AS dwells, (sum(dwell_ms) // count(*))::BIGINT AS avg_dwell_ms
FROM dwells WHERE dwell_ms IS NOT NULL GROUP BY ALL
