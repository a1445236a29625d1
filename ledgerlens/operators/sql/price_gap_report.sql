-- Stretches of more than six hours between consecutive priced minutes of a token.
WITH m AS (SELECT DISTINCT symbol, contract_address, minute AT TIME ZONE 'UTC' AS minute FROM minute_prices WHERE price IS NOT NULL),
g AS (SELECT symbol, contract_address, minute AS gap_start,
             lead(minute) OVER (PARTITION BY symbol, contract_address ORDER BY minute) AS gap_end FROM m)
SELECT symbol, contract_address, gap_start, gap_end, CAST(date_diff('minute', gap_start, gap_end) AS BIGINT) AS gap_minutes
FROM g WHERE gap_end IS NOT NULL AND gap_end - gap_start > INTERVAL 6 HOUR
