-- Daily USD trading volume of the product with an eight-row moving average.
WITH trades AS (
  SELECT * EXCLUDE (rn) REPLACE (lower(trim(project)) AS project) FROM (
    SELECT block_time AT TIME ZONE 'UTC' AS block_time, tx_hash, trace_address, evt_index, project, version, trader,
           token_a_address, token_a_amount, token_b_address, token_b_amount,
           row_number() OVER (PARTITION BY tx_hash, trace_address, evt_index
                              ORDER BY block_time NULLS LAST, project NULLS LAST, version NULLS LAST, trader NULLS LAST,
                                       token_a_address NULLS LAST, token_a_amount NULLS LAST, token_b_address NULLS LAST,
                                       token_b_amount NULLS LAST) AS rn
    FROM dex_trades) WHERE rn = 1),
mp AS (SELECT contract_address, minute AT TIME ZONE 'UTC' AS minute, AVG(price) AS price
       FROM (SELECT DISTINCT * FROM minute_prices) WHERE price IS NOT NULL AND contract_address IS NOT NULL GROUP BY ALL),
priced AS (
  SELECT t.*, pa.price AS pa, pb.price AS pb,
         CASE WHEN pa.price IS NOT NULL THEN t.token_a_amount * pa.price ELSE t.token_b_amount * pb.price END AS usd,
         pa.price IS NOT NULL OR pb.price IS NOT NULL AS is_priced
  FROM trades t
  LEFT JOIN mp pa ON pa.contract_address = t.token_a_address AND pa.minute = date_trunc('minute', t.block_time)
  LEFT JOIN mp pb ON pb.contract_address = t.token_b_address AND pb.minute = date_trunc('minute', t.block_time)),
d AS (SELECT CAST(block_time AS DATE) AS day, SUM(usd) AS volume_usd, COUNT(*) AS trades FROM priced
      WHERE is_priced AND (token_a_address = (SELECT token_address FROM products WHERE symbol = 'NTVLX2') OR token_b_address = (SELECT token_address FROM products WHERE symbol = 'NTVLX2')) GROUP BY 1)
SELECT day, volume_usd, trades, AVG(volume_usd) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS volume_ma FROM d
