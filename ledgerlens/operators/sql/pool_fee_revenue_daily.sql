-- Swap fees per pool and day; the price of a token is that of its latest day with one.
WITH p AS (
  SELECT contract_address AS token, CAST(minute AT TIME ZONE 'UTC' AS DATE) AS day, AVG(price) AS price
  FROM (SELECT DISTINCT * FROM minute_prices WHERE price IS NOT NULL AND contract_address IS NOT NULL) GROUP BY ALL
),
s AS (
  SELECT contract_address AS pool, CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS swaps,
         SUM(CASE WHEN amount0 > 0 THEN amount0::DOUBLE ELSE 0 END) AS a0, SUM(CASE WHEN amount1 > 0 THEN amount1::DOUBLE ELSE 0 END) AS a1
  FROM (SELECT DISTINCT * FROM pool_logs WHERE event_name = 'swap') GROUP BY ALL
),
f AS (
  SELECT s.*, q.*, a0 * fee_tier / 1e6 / pow(10, token0_decimals) AS fee0, a1 * fee_tier / 1e6 / pow(10, token1_decimals) AS fee1
  FROM s LEFT JOIN pools q ON q.pool_address = s.pool
)
SELECT pool, f.day, swaps, fee_tier, fee0, fee1,
       CASE WHEN fee0 = 0 THEN 0 ELSE fee0 * p0.price END + CASE WHEN fee1 = 0 THEN 0 ELSE fee1 * p1.price END AS fee_usd
FROM f ASOF LEFT JOIN p AS p0 ON p0.token = f.token0_address AND f.day >= p0.day
       ASOF LEFT JOIN p AS p1 ON p1.token = f.token1_address AND f.day >= p1.day
