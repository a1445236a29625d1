-- Holders, total and share of the ten largest wallets of the product per day.
WITH b AS (SELECT CAST(day AT TIME ZONE 'UTC' AS DATE) AS day, wallet_address AS wallet, SUM(amount) AS amount
           FROM (SELECT DISTINCT * FROM balances_daily WHERE token_address = (SELECT token_address FROM products WHERE symbol = 'NTVLX2')) GROUP BY ALL),
p AS (SELECT * FROM b WHERE amount > 0 AND wallet <> from_hex(repeat('00', 20))),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY amount DESC, wallet) AS rn FROM p)
SELECT day, COUNT(*) AS holders, SUM(amount) AS total, SUM(amount) FILTER (WHERE rn <= 10) AS top10,
       SUM(amount) FILTER (WHERE rn <= 10) / NULLIF(SUM(amount), 0) AS top10_share
FROM r GROUP BY day
