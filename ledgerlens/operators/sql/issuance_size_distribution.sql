-- Issue and redeem events per product, month and power-of-ten size band.
WITH logs AS (SELECT DISTINCT * FROM issuance_logs),
ev AS (
  SELECT l.evt_block_time AT TIME ZONE 'UTC' AS evt_block_time, l.direction, l.account, p.symbol,
         CAST(l.quantity AS DOUBLE) / 1e18 AS amount
  FROM logs l
  JOIN products p
    ON l.set_token = p.token_address
   AND ((l.module = 'basic' AND p.issuance_model = 'Standard')
        OR (l.module IN ('debt', 'debt_v2') AND p.issuance_model = 'Debt'))
)
SELECT symbol, CAST(date_trunc('month', evt_block_time) AS DATE) AS month,
       CASE direction WHEN 'issue' THEN 'Issue' WHEN 'redeem' THEN 'Redeem' END AS evt_type,
       CASE WHEN amount > 0 THEN CAST(floor(log10(amount)) AS INTEGER) END AS size_band,
       COUNT(*) AS events, SUM(amount) AS amount, COUNT(DISTINCT account) AS wallets
FROM ev
GROUP BY symbol, month, evt_type, size_band
