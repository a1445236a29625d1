-- Daily issued and redeemed units per product and router; a transaction routed by k routers credits each 1/k.
WITH logs AS (SELECT DISTINCT * FROM issuance_logs),
ev AS (
  SELECT l.evt_block_time AT TIME ZONE 'UTC' AS evt_block_time, l.evt_tx_hash, l.direction, p.symbol,
         CAST(l.quantity AS DOUBLE) / 1e18 AS amount
  FROM logs l
  JOIN products p
    ON l.set_token = p.token_address
   AND ((l.module = 'basic' AND p.issuance_model = 'Standard')
        OR (l.module IN ('debt', 'debt_v2') AND p.issuance_model = 'Debt'))
),
r AS (SELECT DISTINCT evt_tx_hash, direction, contract_address AS router FROM router_logs),
k AS (SELECT evt_tx_hash, direction, COUNT(*) AS n FROM r GROUP BY evt_tx_hash, direction),
legs AS (
  SELECT e.symbol, CAST(e.evt_block_time AS DATE) AS day,
         CASE e.direction WHEN 'issue' THEN 'Issue' WHEN 'redeem' THEN 'Redeem' END AS evt_type,
         r.router, e.amount / COALESCE(k.n, 1) AS units
  FROM ev e
  LEFT JOIN r ON r.evt_tx_hash = e.evt_tx_hash AND r.direction = e.direction
  LEFT JOIN k ON k.evt_tx_hash = e.evt_tx_hash AND k.direction = e.direction
),
per AS (
  SELECT symbol, day, evt_type, router, COUNT(*) AS events, SUM(units) AS amount
  FROM legs GROUP BY symbol, day, evt_type, router
),
c AS (SELECT address, lower(trim(label_type)) AS label_type, trim(namespace) AS namespace, trim(name) AS name FROM address_labels),
names AS (SELECT DISTINCT ON (address) address, name FROM c
          ORDER BY address, label_type ASC NULLS LAST, namespace ASC NULLS LAST, name ASC NULLS LAST)
SELECT per.symbol, per.day, per.evt_type,
       CASE WHEN per.router IS NULL THEN 'Direct' ELSE 'Exchange' END AS route,
       per.router, names.name AS router_name, per.events, per.amount,
       per.amount / NULLIF(SUM(per.amount) OVER (PARTITION BY per.symbol, per.day, per.evt_type), 0) AS share
FROM per LEFT JOIN names ON names.address = per.router
