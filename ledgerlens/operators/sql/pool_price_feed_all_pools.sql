-- Gap-filled hourly swap ratio of every pool.
WITH sw AS (SELECT contract_address AS pool, date_trunc('hour', evt_block_time AT TIME ZONE 'UTC') AS hour,
              abs(CAST(amount1 AS DOUBLE)) / abs(CAST(amount0 AS DOUBLE)) AS ratio
       FROM (SELECT DISTINCT * FROM pool_logs WHERE event_name = 'swap') WHERE amount0 <> 0),
h AS (SELECT pool, hour, AVG(ratio) AS r, COUNT(*) AS n FROM sw GROUP BY ALL),
sp AS (SELECT pool, unnest(generate_series(MIN(hour), TIMESTAMP '2022-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour FROM h GROUP BY pool)
SELECT sp.pool, sp.hour,
       last_value(h.r IGNORE NULLS) OVER (PARTITION BY sp.pool ORDER BY sp.hour ROWS UNBOUNDED PRECEDING) AS ratio_mean,
       COALESCE(h.n, 0) AS swaps, h.n IS NULL AS filled
FROM sp LEFT JOIN h ON h.pool = sp.pool AND h.hour = sp.hour
