-- Daily supply from issuance events against supply from mints and burns.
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
t AS (SELECT DISTINCT * FROM token_transfers WHERE value IS NOT NULL AND (from_address = from_hex(repeat('00', 20)) OR to_address = from_hex(repeat('00', 20)))),
n AS (SELECT p.symbol, CAST(t.evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day,
             SUM(CASE WHEN t.from_address = from_hex(repeat('00', 20)) THEN CAST(t.value AS DOUBLE) / 1e18 ELSE 0 END
               - CASE WHEN t.to_address = from_hex(repeat('00', 20)) THEN CAST(t.value AS DOUBLE) / 1e18 ELSE 0 END) AS net
      FROM t JOIN products p ON p.token_address = t.contract_address GROUP BY ALL),
j AS (SELECT d.symbol, d.day, d.supply AS event_supply,
             COALESCE((SELECT SUM(n.net) FROM n WHERE n.symbol = d.symbol AND n.day <= d.day), 0) AS transfer_supply
      FROM issuance_daily_rows d)
SELECT symbol, day, event_supply, transfer_supply, event_supply - transfer_supply AS difference,
       abs(event_supply - transfer_supply) > 1e-9 * greatest(1, abs(event_supply)) AS mismatch FROM j
