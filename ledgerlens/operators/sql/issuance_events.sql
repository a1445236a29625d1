-- Normalised issue/redeem events with route type.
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
routed AS (SELECT DISTINCT evt_tx_hash, direction FROM router_logs)
SELECT e.evt_block_time, e.evt_tx_hash, e.evt_index, e.module, e.token_address, e.symbol,
       CASE WHEN r.evt_tx_hash IS NOT NULL THEN 'Exchange' ELSE 'Standard' END AS contract_use_type,
       CASE e.direction WHEN 'issue' THEN 'Issue' WHEN 'redeem' THEN 'Redeem' END AS evt_type,
       e.account AS wallet_address, e.amount
FROM ev e LEFT JOIN routed r ON r.evt_tx_hash = e.evt_tx_hash AND r.direction = e.direction
