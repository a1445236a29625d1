-- Repeats, orphans, failures, wrong times and empty days of every event table.
SELECT 'token_transfers' AS table_name, (SELECT COUNT(*) FROM token_transfers) AS row_count, (SELECT COUNT(*) FROM token_transfers) - COUNT(d.evt_tx_hash) AS repeats,
       COUNT(*) FILTER (d.evt_tx_hash IS NOT NULL AND c.hash IS NULL) AS orphans, COUNT(*) FILTER (NOT c.success) AS failed,
       COUNT(*) FILTER (c.block_time <> d.evt_block_time) AS misdated, MIN(d.evt_block_time) AS first_at, MAX(d.evt_block_time) AS last_at,
       COALESCE(date_diff('day', CAST(MIN(d.evt_block_time) AT TIME ZONE 'UTC' AS DATE), CAST(MAX(d.evt_block_time) AT TIME ZONE 'UTC' AS DATE)) + 1 - COUNT(DISTINCT CAST(d.evt_block_time AT TIME ZONE 'UTC' AS DATE)), 0) AS empty_days
FROM (SELECT DISTINCT * FROM token_transfers) d LEFT JOIN chain_txs c ON c.hash = d.evt_tx_hash
UNION ALL
SELECT 'issuance_logs' AS table_name, (SELECT COUNT(*) FROM issuance_logs) AS row_count, (SELECT COUNT(*) FROM issuance_logs) - COUNT(d.evt_tx_hash) AS repeats,
       COUNT(*) FILTER (d.evt_tx_hash IS NOT NULL AND c.hash IS NULL) AS orphans, COUNT(*) FILTER (NOT c.success) AS failed,
       COUNT(*) FILTER (c.block_time <> d.evt_block_time) AS misdated, MIN(d.evt_block_time) AS first_at, MAX(d.evt_block_time) AS last_at,
       COALESCE(date_diff('day', CAST(MIN(d.evt_block_time) AT TIME ZONE 'UTC' AS DATE), CAST(MAX(d.evt_block_time) AT TIME ZONE 'UTC' AS DATE)) + 1 - COUNT(DISTINCT CAST(d.evt_block_time AT TIME ZONE 'UTC' AS DATE)), 0) AS empty_days
FROM (SELECT DISTINCT * FROM issuance_logs) d LEFT JOIN chain_txs c ON c.hash = d.evt_tx_hash
UNION ALL
SELECT 'router_logs' AS table_name, (SELECT COUNT(*) FROM router_logs) AS row_count, (SELECT COUNT(*) FROM router_logs) - COUNT(d.evt_tx_hash) AS repeats,
       COUNT(*) FILTER (d.evt_tx_hash IS NOT NULL AND c.hash IS NULL) AS orphans, COUNT(*) FILTER (NOT c.success) AS failed,
       COUNT(*) FILTER (c.block_time <> d.evt_block_time) AS misdated, MIN(d.evt_block_time) AS first_at, MAX(d.evt_block_time) AS last_at,
       COALESCE(date_diff('day', CAST(MIN(d.evt_block_time) AT TIME ZONE 'UTC' AS DATE), CAST(MAX(d.evt_block_time) AT TIME ZONE 'UTC' AS DATE)) + 1 - COUNT(DISTINCT CAST(d.evt_block_time AT TIME ZONE 'UTC' AS DATE)), 0) AS empty_days
FROM (SELECT DISTINCT * FROM router_logs) d LEFT JOIN chain_txs c ON c.hash = d.evt_tx_hash
UNION ALL
SELECT 'pool_logs' AS table_name, (SELECT COUNT(*) FROM pool_logs) AS row_count, (SELECT COUNT(*) FROM pool_logs) - COUNT(d.evt_tx_hash) AS repeats,
       COUNT(*) FILTER (d.evt_tx_hash IS NOT NULL AND c.hash IS NULL) AS orphans, COUNT(*) FILTER (NOT c.success) AS failed,
       COUNT(*) FILTER (c.block_time <> d.evt_block_time) AS misdated, MIN(d.evt_block_time) AS first_at, MAX(d.evt_block_time) AS last_at,
       COALESCE(date_diff('day', CAST(MIN(d.evt_block_time) AT TIME ZONE 'UTC' AS DATE), CAST(MAX(d.evt_block_time) AT TIME ZONE 'UTC' AS DATE)) + 1 - COUNT(DISTINCT CAST(d.evt_block_time AT TIME ZONE 'UTC' AS DATE)), 0) AS empty_days
FROM (SELECT DISTINCT * FROM pool_logs) d LEFT JOIN chain_txs c ON c.hash = d.evt_tx_hash
UNION ALL
SELECT 'dex_trades' AS table_name, (SELECT COUNT(*) FROM dex_trades) AS row_count, (SELECT COUNT(*) FROM dex_trades) - COUNT(d.tx_hash) AS repeats,
       COUNT(*) FILTER (d.tx_hash IS NOT NULL AND c.hash IS NULL) AS orphans, COUNT(*) FILTER (NOT c.success) AS failed,
       COUNT(*) FILTER (c.block_time <> d.block_time) AS misdated, MIN(d.block_time) AS first_at, MAX(d.block_time) AS last_at,
       COALESCE(date_diff('day', CAST(MIN(d.block_time) AT TIME ZONE 'UTC' AS DATE), CAST(MAX(d.block_time) AT TIME ZONE 'UTC' AS DATE)) + 1 - COUNT(DISTINCT CAST(d.block_time AT TIME ZONE 'UTC' AS DATE)), 0) AS empty_days
FROM (SELECT DISTINCT * FROM dex_trades) d LEFT JOIN chain_txs c ON c.hash = d.tx_hash
UNION ALL
SELECT 'protocol_logs' AS table_name, (SELECT COUNT(*) FROM protocol_logs) AS row_count, (SELECT COUNT(*) FROM protocol_logs) - COUNT(d.evt_tx_hash) AS repeats,
       COUNT(*) FILTER (d.evt_tx_hash IS NOT NULL AND c.hash IS NULL) AS orphans, COUNT(*) FILTER (NOT c.success) AS failed,
       COUNT(*) FILTER (c.block_time <> d.evt_block_time) AS misdated, MIN(d.evt_block_time) AS first_at, MAX(d.evt_block_time) AS last_at,
       COALESCE(date_diff('day', CAST(MIN(d.evt_block_time) AT TIME ZONE 'UTC' AS DATE), CAST(MAX(d.evt_block_time) AT TIME ZONE 'UTC' AS DATE)) + 1 - COUNT(DISTINCT CAST(d.evt_block_time AT TIME ZONE 'UTC' AS DATE)), 0) AS empty_days
FROM (SELECT DISTINCT * FROM protocol_logs) d LEFT JOIN chain_txs c ON c.hash = d.evt_tx_hash
