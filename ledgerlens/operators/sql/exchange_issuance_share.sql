-- Daily share of issuance routed through exchanges.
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
routed AS (SELECT DISTINCT evt_tx_hash, direction FROM router_logs),
events AS (
  SELECT e.*, CASE WHEN r.evt_tx_hash IS NOT NULL THEN 'Exchange' ELSE 'Standard' END AS contract_use_type
  FROM ev e LEFT JOIN routed r ON r.evt_tx_hash = e.evt_tx_hash AND r.direction = e.direction
)
SELECT symbol, CAST(evt_block_time AS DATE) AS day,
       CASE direction WHEN 'issue' THEN 'Issue' ELSE 'Redeem' END AS evt_type,
       SUM(amount) AS total_amount,
       SUM(CASE WHEN contract_use_type = 'Exchange' THEN amount ELSE 0 END) AS exchange_amount,
       SUM(CASE WHEN contract_use_type = 'Exchange' THEN amount ELSE 0 END) / NULLIF(SUM(amount), 0) AS exchange_share,
       COUNT(*) AS events
FROM events GROUP BY ALL
