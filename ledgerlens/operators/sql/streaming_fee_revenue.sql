-- Daily streaming-fee revenue of the product (1.95 % a year).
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
         WINDOW w AS (PARTITION BY fsp.pool ORDER BY fsp.hour ROWS UNBOUNDED PRECEDING)),
t AS (SELECT DISTINCT * FROM token_transfers
      WHERE contract_address = (SELECT token_address FROM products WHERE symbol = 'NTVLX2') AND value IS NOT NULL AND (from_address = from_hex(repeat('00', 20)) OR to_address = from_hex(repeat('00', 20)))),
d AS (SELECT CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day,
             SUM(CASE WHEN from_address = from_hex(repeat('00', 20)) THEN CAST(value AS DOUBLE) / 1e18 ELSE 0 END
               - CASE WHEN to_address = from_hex(repeat('00', 20)) THEN CAST(value AS DOUBLE) / 1e18 ELSE 0 END) AS net,
             bool_or(from_address = from_hex(repeat('00', 20))) AS has_mint
      FROM t GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(CAST((SELECT MIN(day) FROM d WHERE has_mint) AS TIMESTAMP), TIMESTAMP '2022-12-31',
                                         INTERVAL 1 DAY)) AS DATE) AS day),
r AS (SELECT s.day, COALESCE(d.net, 0) AS net_units,
             (SELECT COALESCE(SUM(d2.net), 0) FROM d d2 WHERE d2.day <= s.day) AS units
      FROM s LEFT JOIN d ON d.day = s.day),
x AS (SELECT r.*, f.usd_price AS price, r.units * f.usd_price AS aum, r.units * f.usd_price * 0.0195 / 365 AS revenue
      FROM r LEFT JOIN feed f ON f.hour = CAST(r.day AS TIMESTAMP))
SELECT day, net_units, units, price, aum, revenue,
       AVG(revenue) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS revenue_ma FROM x
