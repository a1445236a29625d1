-- Other tokens held by holders of NTVLX2 at the end of 2022.
WITH v AS (SELECT DISTINCT * FROM token_transfers WHERE value IS NOT NULL AND evt_block_time <= TIMESTAMPTZ '2022-12-31 23:59:59+00'),
legs AS (
  SELECT contract_address AS token, to_address AS wallet, CAST(value AS HUGEINT) AS moved FROM v
  UNION ALL SELECT contract_address, from_address, -CAST(value AS HUGEINT) FROM v
),
held AS (
  SELECT token, wallet FROM legs
  WHERE wallet <> from_hex('0000000000000000000000000000000000000000')
    AND wallet NOT IN (SELECT address FROM address_labels WHERE lower(trim(label_type)) = 'contract')
  GROUP BY token, wallet HAVING SUM(moved) > 0
),
product AS (SELECT token_address FROM products WHERE symbol = 'NTVLX2'),
owners AS (SELECT wallet FROM held WHERE token = (SELECT token_address FROM product))
SELECT token, COUNT(*) FILTER (wallet IN (SELECT wallet FROM owners)) AS holders,
       COUNT(*) FILTER (wallet IN (SELECT wallet FROM owners)) / (SELECT COUNT(*) FROM owners)::DOUBLE AS holder_share,
       COUNT(*) AS wallets
FROM held WHERE token <> (SELECT token_address FROM product)
GROUP BY token HAVING holders > 0
