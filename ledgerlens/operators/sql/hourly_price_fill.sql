-- Gap-filled hourly USD price per token up to 2022-12-31 23:00.
WITH p AS (SELECT DISTINCT * FROM minute_prices),
h AS (SELECT symbol, contract_address, date_trunc('hour', minute AT TIME ZONE 'UTC') AS hour, AVG(price) AS hp
      FROM p WHERE price IS NOT NULL GROUP BY ALL),
s AS (SELECT symbol, contract_address, unnest(generate_series(MIN(hour), TIMESTAMP '2022-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour
      FROM h GROUP BY symbol, contract_address)
SELECT s.symbol, s.contract_address, s.hour,
       last_value(h.hp IGNORE NULLS) OVER (PARTITION BY s.symbol, s.contract_address ORDER BY s.hour ROWS UNBOUNDED PRECEDING) AS price,
       h.hp IS NULL AS filled
FROM s LEFT JOIN h ON h.symbol = s.symbol AND h.contract_address IS NOT DISTINCT FROM s.contract_address AND h.hour = s.hour
