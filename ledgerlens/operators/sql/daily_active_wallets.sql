-- Distinct senders, receivers and active wallets per token and day.
WITH t AS (SELECT DISTINCT * FROM token_transfers),
z AS (SELECT from_hex(repeat('00', 20)) AS zero),
b AS (SELECT contract_address AS token, CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day, from_address, to_address FROM t),
a AS (SELECT token, day, from_address AS address FROM b UNION SELECT token, day, to_address FROM b),
act AS (SELECT token, day, COUNT(*) FILTER (WHERE address <> (SELECT zero FROM z)) AS active FROM a GROUP BY ALL)
SELECT b.token, b.day,
       COUNT(DISTINCT CASE WHEN from_address <> z.zero THEN from_address END) AS senders,
       COUNT(DISTINCT CASE WHEN to_address <> z.zero THEN to_address END) AS receivers,
       MAX(act.active) AS active, COUNT(*) AS transfers
FROM b JOIN act USING (token, day), z GROUP BY b.token, b.day
