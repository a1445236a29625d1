-- First and last activity and first received token per wallet.
WITH t AS (SELECT DISTINCT * FROM token_transfers),
z AS (SELECT from_hex(repeat('00', 20)) AS zero),
legs AS (
  SELECT to_address AS address, evt_block_time AT TIME ZONE 'UTC' AS ts, contract_address AS token, TRUE AS received FROM t
  UNION ALL
  SELECT from_address, evt_block_time AT TIME ZONE 'UTC', contract_address, FALSE FROM t
)
SELECT address, MIN(ts) AS first_seen, MAX(ts) AS last_seen,
       arg_min(token, (ts, token)) FILTER (WHERE received) AS first_token,
       COUNT(DISTINCT token) AS tokens
FROM legs WHERE address <> (SELECT zero FROM z) GROUP BY address
