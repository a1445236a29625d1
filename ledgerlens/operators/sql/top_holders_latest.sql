-- The twenty largest holders of each token on its last balance day.
WITH b AS (SELECT CAST(day AT TIME ZONE 'UTC' AS DATE) AS day, wallet_address AS wallet, token_address AS token, SUM(amount) AS amount
           FROM (SELECT DISTINCT * FROM balances_daily) GROUP BY ALL),
l AS (SELECT token, MAX(day) AS last_day FROM b GROUP BY token),
p AS (SELECT b.* FROM b JOIN l ON b.token = l.token AND b.day = l.last_day WHERE b.amount > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY token ORDER BY amount DESC, wallet) AS rank,
             amount / SUM(amount) OVER (PARTITION BY token) AS share FROM p)
SELECT token, day, CAST(rank AS INTEGER) AS rank, wallet, amount, share FROM r WHERE rank <= 20
