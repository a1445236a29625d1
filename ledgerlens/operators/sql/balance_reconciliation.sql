-- Reported product balances that disagree with transfer-derived balances.
WITH t AS (SELECT DISTINCT * FROM token_transfers WHERE contract_address = (SELECT token_address FROM products WHERE symbol = 'NTVLX2') AND value IS NOT NULL),
legs AS (SELECT to_address AS wallet, CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day, CAST(value AS DOUBLE) / 1e18 AS amt FROM t
         UNION ALL
         SELECT from_address, CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE), -(CAST(value AS DOUBLE) / 1e18) FROM t),
net AS (SELECT wallet, day, SUM(amt) AS net FROM legs GROUP BY ALL),
rep AS (SELECT CAST(day AT TIME ZONE 'UTC' AS DATE) AS day, wallet_address AS wallet, SUM(amount) AS reported
        FROM (SELECT DISTINCT * FROM balances_daily WHERE token_address = (SELECT token_address FROM products WHERE symbol = 'NTVLX2')) GROUP BY ALL),
j AS (SELECT r.day, r.wallet, r.reported,
             COALESCE((SELECT SUM(n.net) FROM net n WHERE n.wallet = r.wallet AND n.day <= r.day), 0) AS derived
      FROM rep r)
SELECT day, wallet, reported, derived, reported - derived AS difference FROM j
WHERE abs(reported - derived) > 1e-6 * greatest(1, abs(derived))
