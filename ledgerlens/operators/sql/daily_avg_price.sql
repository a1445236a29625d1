-- Mean daily USD price per token (symbol, contract address).
SELECT symbol, contract_address, CAST(minute AT TIME ZONE 'UTC' AS DATE) AS day, AVG(price) AS avg_price, COUNT(*) AS n
FROM (SELECT DISTINCT * FROM minute_prices) WHERE price IS NOT NULL
GROUP BY ALL
