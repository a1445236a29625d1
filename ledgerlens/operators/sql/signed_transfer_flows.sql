-- Units received, sent and net per token, holder and minute.
WITH t AS (SELECT DISTINCT * FROM token_transfers),
legs AS (
  SELECT contract_address AS token, to_address AS holder, date_trunc('minute', evt_block_time AT TIME ZONE 'UTC') AS minute,
         value AS inflow, CAST(0 AS DECIMAL(38,0)) AS outflow FROM t WHERE value IS NOT NULL
  UNION ALL
  SELECT contract_address, from_address, date_trunc('minute', evt_block_time AT TIME ZONE 'UTC'),
         CAST(0 AS DECIMAL(38,0)), value FROM t WHERE value IS NOT NULL
)
SELECT token, holder, minute, SUM(inflow) AS inflow, SUM(outflow) AS outflow, SUM(inflow) - SUM(outflow) AS net
FROM legs GROUP BY token, holder, minute
