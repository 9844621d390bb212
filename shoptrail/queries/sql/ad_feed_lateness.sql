WITH ${shared/ad_clicks},
lags AS (SELECT strftime(make_timestamp(arrival_us), '%Y-%m-%d %H') AS arrival_hour, arrival_ms - ts_ms AS lag_ms FROM ad_clicks)
SELECT arrival_hour, count(*) AS clicks, count(*) FILTER (lag_ms < 0) AS early_clicks, count(*) FILTER (lag_ms > 60000) AS late_clicks,
       list(lag_ms ORDER BY lag_ms)[(count(*) + 1) // 2] AS median_lag_ms,
       list(lag_ms ORDER BY lag_ms)[(99 * count(*) + 99) // 100] AS p99_lag_ms, max(lag_ms) AS max_lag_ms
FROM lags GROUP BY arrival_hour
