-- Daily TVL of the product: supply x summed units x daily native price.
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
u AS (SELECT CAST(day AT TIME ZONE 'UTC' AS DATE) AS day, SUM(real_units) AS units
      FROM (SELECT DISTINCT ON (day, set_address, component_address) * FROM set_positions WHERE set_address = (SELECT token_address FROM products WHERE symbol = 'NTVLX2'))
      WHERE real_units IS NOT NULL GROUP BY 1),
pr AS (SELECT CAST(minute AT TIME ZONE 'UTC' AS DATE) AS day, AVG(price) AS price
       FROM (SELECT DISTINCT * FROM minute_prices WHERE symbol = 'NTV') WHERE price IS NOT NULL GROUP BY 1)
SELECT d.day, d.supply, u.units, pr.price, d.supply * u.units * pr.price AS tvl_usd
FROM issuance_daily_rows d JOIN u ON u.day = d.day JOIN pr ON pr.day = d.day WHERE d.symbol = 'NTVLX2'
