-- The ten tokens with most transfers per day.
WITH t AS (SELECT DISTINCT * FROM token_transfers),
c AS (SELECT CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day, contract_address AS token, COUNT(*) AS transfers,
             COUNT(DISTINCT from_address) AS senders FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY transfers DESC, token ASC) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, token, transfers, senders FROM r WHERE rank <= 10
