-- Double-entry ledger of product units per wallet.
WITH t AS (SELECT DISTINCT * FROM token_transfers WHERE contract_address = (SELECT token_address FROM products WHERE symbol = 'NTVLX2') AND value IS NOT NULL),
lp AS (SELECT DISTINCT * FROM pool_logs WHERE contract_address = (SELECT DISTINCT address FROM address_labels WHERE trim(name) = 'NTVLX2-WNTV Pool') AND event_name IN ('mint', 'burn')),
ledger AS (
  SELECT from_address AS address, date_trunc('minute', evt_block_time AT TIME ZONE 'UTC') AS evt_block_minute,
         -(CAST(value AS DOUBLE) / 1e18) AS amount, 'transfer' AS type, evt_tx_hash FROM t
  UNION ALL
  SELECT to_address, date_trunc('minute', evt_block_time AT TIME ZONE 'UTC'), CAST(value AS DOUBLE) / 1e18, 'transfer', evt_tx_hash FROM t
  UNION ALL
  SELECT x.from_address, date_trunc('minute', lp.evt_block_time AT TIME ZONE 'UTC'),
         CASE WHEN lp.event_name = 'mint' THEN 1 ELSE -1 END * (CAST(lp.amount0 AS DOUBLE) / 1e18),
         CASE WHEN lp.event_name = 'mint' THEN 'uniswapv3_add' ELSE 'uniswapv3_remove' END, lp.evt_tx_hash
  FROM lp JOIN chain_txs x ON x.hash = lp.evt_tx_hash),
movements AS (SELECT * FROM ledger WHERE address <> from_hex(repeat('00', 20))
              AND address NOT IN (SELECT address FROM address_labels WHERE lower(trim(label_type)) = 'contract'))
SELECT * FROM movements
