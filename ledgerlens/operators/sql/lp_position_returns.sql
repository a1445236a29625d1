-- Every liquidity provider's position at the end of 2022 against having kept the tokens.
WITH e AS (SELECT DISTINCT * FROM pool_logs WHERE event_name IN ('swap', 'mint', 'burn') AND evt_block_time < TIMESTAMPTZ '2023-01-01 00:00:00+00'),
s AS (SELECT contract_address AS pool, evt_tx_hash, event_name, CASE WHEN event_name = 'burn' THEN -amount0 ELSE amount0 END AS a0,
             CASE WHEN event_name = 'burn' THEN -amount1 ELSE amount1 END AS a1,
             COALESCE(CASE WHEN event_name = 'burn' THEN -liquidity ELSE liquidity END, 0) AS l FROM e),
r AS (SELECT pool, CAST(SUM(a0) AS DOUBLE) AS r0, CAST(SUM(a1) AS DOUBLE) AS r1 FROM s GROUP BY pool),
o AS (SELECT s.pool, x.from_address AS provider, CAST(SUM(a0) AS DOUBLE) AS n0, CAST(SUM(a1) AS DOUBLE) AS n1, CAST(SUM(l) AS DOUBLE) AS l
      FROM s JOIN chain_txs x ON x.hash = s.evt_tx_hash WHERE event_name <> 'swap' GROUP BY ALL),
d AS (SELECT contract_address AS token, date_trunc('day', minute AT TIME ZONE 'UTC') AS day, AVG(price) AS price
      FROM (SELECT DISTINCT * FROM minute_prices WHERE price IS NOT NULL AND contract_address IS NOT NULL) GROUP BY ALL),
p AS (SELECT token, arg_max(price, day) AS price FROM d WHERE day <= TIMESTAMP '2022-12-31' GROUP BY token),
v AS (SELECT o.pool, o.provider, n0 / power(10, token0_decimals) AS net0, n1 / power(10, token1_decimals) AS net1,
             o.l / NULLIF((SELECT SUM(l) FROM o t WHERE t.pool = o.pool), 0) AS pool_share,
             r0 / power(10, token0_decimals) AS r0, r1 / power(10, token1_decimals) AS r1, p0.price AS p0, p1.price AS p1
      FROM o JOIN r ON r.pool = o.pool LEFT JOIN pools q ON q.pool_address = o.pool
      LEFT JOIN p p0 ON p0.token = q.token0_address LEFT JOIN p p1 ON p1.token = q.token1_address)
SELECT pool, provider, net0, net1, pool_share, pool_share * r0 AS position0, pool_share * r1 AS position1,
       net0 * p0 + net1 * p1 AS held_usd, pool_share * r0 * p0 + pool_share * r1 * p1 AS position_usd,
       pool_share * r0 * p0 + pool_share * r1 * p1 - (net0 * p0 + net1 * p1) AS result_usd
FROM v
