-- Liquidity added and removed per pool and provider (transaction sender).
WITH e AS (SELECT DISTINCT * FROM pool_logs WHERE event_name IN ('mint', 'burn'))
SELECT e.contract_address AS pool, x.from_address AS provider,
       COUNT(*) FILTER (WHERE event_name = 'mint') AS mints, COUNT(*) FILTER (WHERE event_name = 'burn') AS burns,
       CAST(SUM(CASE WHEN event_name = 'mint' THEN amount0 ELSE 0 END) AS DECIMAL(38,0)) AS added0,
       CAST(SUM(CASE WHEN event_name = 'burn' THEN amount0 ELSE 0 END) AS DECIMAL(38,0)) AS removed0,
       CAST(SUM(CASE WHEN event_name = 'mint' THEN amount0 ELSE -amount0 END) AS DECIMAL(38,0)) AS net0,
       MIN(evt_block_time AT TIME ZONE 'UTC') AS first_at, MAX(evt_block_time AT TIME ZONE 'UTC') AS last_at
FROM e JOIN chain_txs x ON x.hash = e.evt_tx_hash GROUP BY ALL
