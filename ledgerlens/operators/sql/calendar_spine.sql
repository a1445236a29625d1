-- Day spine per product from its first issuance event to 2022-12-31.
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
)
SELECT symbol, unnest(generate_series(CAST(CAST(MIN(evt_block_time) AS DATE) AS TIMESTAMP), TIMESTAMP '2022-12-31', INTERVAL 1 DAY)) AS bucket
FROM ev GROUP BY symbol
