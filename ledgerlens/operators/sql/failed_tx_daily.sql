-- Daily transactions, failure share and gas used.
SELECT CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS txs,
       COUNT(*) FILTER (WHERE NOT success) AS failed,
       COUNT(*) FILTER (WHERE NOT success) / COUNT(*) AS failed_share,
       CAST(SUM(gas_used) AS BIGINT) AS gas_used, COUNT(DISTINCT from_address) AS senders,
       COUNT(*) FILTER (WHERE to_address IS NULL) AS creations
FROM chain_txs GROUP BY ALL
