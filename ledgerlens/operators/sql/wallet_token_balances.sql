-- Balance and transfer count of every wallet and token at 2022-12-31 23:59:59.
WITH t AS (SELECT DISTINCT * FROM token_transfers),
v AS (SELECT * FROM t WHERE value IS NOT NULL AND evt_block_time <= TIMESTAMPTZ '2022-12-31 23:59:59+00'),
legs AS (
  SELECT contract_address AS token, to_address AS wallet, value AS inflow, CAST(0 AS DECIMAL(38,0)) AS outflow, 1 AS n FROM v
  UNION ALL
  SELECT contract_address, from_address, CAST(0 AS DECIMAL(38,0)), value,
         CASE WHEN from_address = to_address THEN 0 ELSE 1 END FROM v
)
SELECT token, wallet, CAST(SUM(inflow) - SUM(outflow) AS DECIMAL(38,0)) AS balance, CAST(SUM(n) AS BIGINT) AS transfers
FROM legs GROUP BY token, wallet
