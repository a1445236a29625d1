-- Distinct transfers with amounts in token units.
WITH t AS (SELECT DISTINCT * FROM token_transfers),
pc AS (SELECT contract_address, decimals, COUNT(*) AS n FROM minute_prices WHERE contract_address IS NOT NULL GROUP BY ALL),
pd AS (SELECT contract_address, arg_min(decimals, (-n, decimals)) AS decimals FROM pc GROUP BY contract_address),
dec AS (SELECT COALESCE(p.token_address, pd.contract_address) AS contract_address, COALESCE(p.decimals, pd.decimals) AS decimals
        FROM products p FULL JOIN pd ON p.token_address = pd.contract_address)
SELECT t.contract_address, t.from_address, t.to_address, t.value, t.evt_block_time AT TIME ZONE 'UTC' AS evt_block_time,
       t.evt_block_number, t.evt_tx_hash, t.evt_index, dec.decimals,
       CAST(t.value AS DOUBLE) / power(10, dec.decimals) AS amount
FROM t LEFT JOIN dec ON dec.contract_address = t.contract_address
