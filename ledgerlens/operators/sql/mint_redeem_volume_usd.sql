-- Daily USD issuance of the product with eight-row moving averages.
WITH logs AS (SELECT DISTINCT * FROM issuance_logs),
ev AS (
  SELECT l.evt_block_time AT TIME ZONE 'UTC' AS evt_block_time, l.evt_tx_hash, l.evt_index, l.module,
         p.token_address, p.symbol, l.direction, l.account,
         CAST(l.quantity AS DOUBLE) / 1e18 AS amount
  FROM logs l
  JOIN products p
    ON l.set_token = p.token_address
   AND ((l.module = 'basic' AND p.issuance_model = 'Standard')
        OR (l.module IN ('debt', 'debt_v2') AND p.issuance_model = 'Debt'))
),
ev_d AS (SELECT symbol, CAST(evt_block_time AS DATE) AS day, direction, amount FROM ev
         WHERE CAST(evt_block_time AS DATE) <= DATE '2022-12-31'),
facts AS (
  SELECT symbol, day,
         SUM(CASE WHEN direction = 'issue' THEN amount ELSE 0 END) AS issued,
         SUM(CASE WHEN direction = 'redeem' THEN amount ELSE 0 END) AS redeemed
  FROM ev_d GROUP BY symbol, day
),
spine AS (
  SELECT symbol, CAST(unnest(generate_series(CAST(MIN(day) AS TIMESTAMP), TIMESTAMP '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS day
  FROM ev_d GROUP BY symbol
),
daily AS (
  SELECT s.symbol, s.day, COALESCE(f.issued, 0) AS issued_amount, COALESCE(f.redeemed, 0) AS redeemed_amount,
         COALESCE(f.issued, 0) - COALESCE(f.redeemed, 0) AS net_amount,
         COALESCE(f.issued, 0) + COALESCE(f.redeemed, 0) AS gross_amount
  FROM spine s LEFT JOIN facts f ON f.symbol = s.symbol AND f.day = s.day
),
issuance_daily_rows AS (
  SELECT *, SUM(net_amount) OVER (PARTITION BY symbol ORDER BY day ROWS UNBOUNDED PRECEDING) AS supply FROM daily
),
sw AS (SELECT contract_address AS pool, date_trunc('hour', evt_block_time AT TIME ZONE 'UTC') AS hour,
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
px AS (SELECT CAST(hour AS DATE) AS day, AVG(usd_price) AS price_usd FROM feed WHERE usd_price IS NOT NULL GROUP BY 1),
v AS (SELECT d.day, d.symbol, px.price_usd, d.issued_amount * px.price_usd AS issued_usd,
             d.redeemed_amount * px.price_usd AS redeemed_usd, d.net_amount * px.price_usd AS net_usd,
             d.gross_amount * px.price_usd AS gross_usd
      FROM issuance_daily_rows d JOIN px ON px.day = d.day WHERE d.symbol = 'NTVLX2')
SELECT *, AVG(issued_usd) OVER w AS issued_usd_ma, AVG(redeemed_usd) OVER w AS redeemed_usd_ma,
       AVG(net_usd) OVER w AS net_usd_ma, AVG(gross_usd) OVER w AS gross_usd_ma
FROM v WINDOW w AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
