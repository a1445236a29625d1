-- Mark-to-market result per wallet: ledger movements valued at the pool's hourly USD price.
WITH t AS (SELECT DISTINCT * FROM token_transfers WHERE contract_address = (SELECT token_address FROM products WHERE symbol = 'NTVLX2') AND value IS NOT NULL),
lp AS (SELECT DISTINCT * FROM pool_logs WHERE contract_address = (SELECT DISTINCT address FROM address_labels WHERE trim(name) = 'NTVLX2-WNTV Pool') AND event_name IN ('mint', 'burn')),
ledger AS (
  SELECT from_address AS address, date_trunc('minute', evt_block_time AT TIME ZONE 'UTC') AS evt_block_minute,
         -(CAST(value AS DOUBLE) / 1e18) AS amount, 'transfer' AS type, evt_tx_hash FROM t
  UNION ALL
  SELECT to_address, date_trunc('minute', evt_block_time AT TIME ZONE 'UTC'), CAST(value AS DOUBLE) / 1e18, 'transfer', evt_tx_hash FROM t
  UNION ALL
  SELECT x.from_address, date_trunc('minute', lp.evt_block_time AT TIME ZONE 'UTC'),
         CASE WHEN lp.event_name = 'mint' THEN 1 ELSE -1 END * (CAST(lp.amount0 AS DOUBLE) / 1e18),
         CASE WHEN lp.event_name = 'mint' THEN 'uniswapv3_add' ELSE 'uniswapv3_remove' END, lp.evt_tx_hash
  FROM lp JOIN chain_txs x ON x.hash = lp.evt_tx_hash),
movements AS (SELECT * FROM ledger WHERE address <> from_hex(repeat('00', 20))
              AND address NOT IN (SELECT address FROM address_labels WHERE lower(trim(label_type)) = 'contract')),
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
priced AS (SELECT m.address, m.amount, f.usd_price AS price
           FROM movements m LEFT JOIN feed f ON f.hour = date_trunc('hour', m.evt_block_minute)),
per AS (SELECT address, SUM(amount) AS units,
               SUM(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS received_units,
               SUM(CASE WHEN amount < 0 THEN -amount ELSE 0 END) AS sent_units,
               SUM(CASE WHEN amount > 0 THEN amount ELSE 0 END * price) AS cost_all,
               SUM(CASE WHEN amount < 0 THEN -amount ELSE 0 END * price) AS proceeds_all,
               COUNT(*) AS moves, COUNT(*) FILTER (WHERE price IS NULL) AS unpriced_moves
        FROM priced GROUP BY address),
v AS (SELECT per.*,
             CASE WHEN unpriced_moves = 0 THEN cost_all END AS cost_usd,
             CASE WHEN unpriced_moves = 0 THEN proceeds_all END AS proceeds_usd,
             units * (SELECT MAX(usd_price) FROM feed WHERE hour = TIMESTAMP '2022-12-31 23:00:00') AS value_usd
      FROM per)
SELECT address, units, received_units, sent_units, cost_usd, proceeds_usd, value_usd,
       value_usd + proceeds_usd - cost_usd AS pnl_usd, moves, unpriced_moves
FROM v
