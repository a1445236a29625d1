-- Wallets with a positive product balance per day and their mean balance.
WITH b AS (SELECT DISTINCT * FROM balances_daily
           WHERE token_address = (SELECT token_address FROM products WHERE symbol = 'NTVLX2') AND amount > 0 AND wallet_address <> from_hex(repeat('00', 20))),
w AS (SELECT CAST(day AT TIME ZONE 'UTC' AS DATE) AS day, wallet_address, SUM(amount) AS amount FROM b GROUP BY ALL)
SELECT day, COUNT(*) AS holders, AVG(amount) AS mean_amount FROM w GROUP BY day
