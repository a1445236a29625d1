-- Daily swap count and raw amounts in and out per pool.
SELECT contract_address AS pool, CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS swaps,
       CAST(SUM(CASE WHEN amount0 > 0 THEN amount0 ELSE 0 END) AS DECIMAL(38,0)) AS amount0_in,
       CAST(SUM(CASE WHEN amount0 < 0 THEN -amount0 ELSE 0 END) AS DECIMAL(38,0)) AS amount0_out,
       CAST(SUM(CASE WHEN amount1 > 0 THEN amount1 ELSE 0 END) AS DECIMAL(38,0)) AS amount1_in,
       CAST(SUM(CASE WHEN amount1 < 0 THEN -amount1 ELSE 0 END) AS DECIMAL(38,0)) AS amount1_out
FROM (SELECT DISTINCT * FROM pool_logs WHERE event_name = 'swap') GROUP BY ALL
