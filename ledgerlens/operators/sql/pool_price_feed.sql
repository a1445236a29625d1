-- Gap-filled hourly native and USD price of the product from its pool.
WITH sw AS (SELECT contract_address AS pool, date_trunc('hour', evt_block_time AT TIME ZONE 'UTC') AS hour,
              abs(CAST(amount1 AS DOUBLE)) / abs(CAST(amount0 AS DOUBLE)) AS ratio
       FROM (SELECT DISTINCT * FROM pool_logs WHERE event_name = 'swap' AND contract_address = (SELECT DISTINCT address FROM address_labels WHERE trim(name) = 'NTVLX2-WNTV Pool')) WHERE amount0 <> 0),
nat AS (SELECT date_trunc('hour', minute AT TIME ZONE 'UTC') AS hour, AVG(price) AS nu
        FROM (SELECT DISTINCT * FROM minute_prices WHERE symbol = 'NTV') WHERE price IS NOT NULL GROUP BY 1),
fh AS (SELECT pool, sw.hour, AVG(ratio) AS np, AVG(ratio * nu) AS up FROM sw LEFT JOIN nat ON nat.hour = sw.hour GROUP BY ALL),
fsp AS (SELECT pool, unnest(generate_series(MIN(hour), TIMESTAMP '2022-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour FROM fh GROUP BY pool),
feed AS (SELECT fsp.pool, fsp.hour,
                last_value(fh.np IGNORE NULLS) OVER w AS native_price,
                last_value(fh.up IGNORE NULLS) OVER w AS usd_price
         FROM fsp LEFT JOIN fh ON fh.pool = fsp.pool AND fh.hour = fsp.hour
         WINDOW w AS (PARTITION BY fsp.pool ORDER BY fsp.hour ROWS UNBOUNDED PRECEDING))
SELECT * FROM feed
