-- Daily minted, burned and running supply of every token up to 2022-12-31.
WITH t AS (SELECT DISTINCT * FROM token_transfers),
z AS (SELECT from_hex(repeat('00', 20)) AS zero),
f AS (
  SELECT contract_address AS token, CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day,
         SUM(CASE WHEN from_address = z.zero THEN value ELSE 0 END) AS minted,
         SUM(CASE WHEN to_address = z.zero THEN value ELSE 0 END) AS burned
  FROM t, z WHERE value IS NOT NULL AND (from_address = z.zero OR to_address = z.zero)
  GROUP BY ALL
),
s AS (SELECT token, CAST(unnest(generate_series(CAST(MIN(day) AS TIMESTAMP), TIMESTAMP '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS day
      FROM f GROUP BY token),
d AS (SELECT s.token, s.day, COALESCE(f.minted, 0) AS minted, COALESCE(f.burned, 0) AS burned,
             COALESCE(f.minted, 0) - COALESCE(f.burned, 0) AS net
      FROM s LEFT JOIN f ON f.token = s.token AND f.day = s.day)
SELECT token, day, CAST(minted AS DECIMAL(38,0)) AS minted, CAST(burned AS DECIMAL(38,0)) AS burned,
       CAST(net AS DECIMAL(38,0)) AS net,
       CAST(SUM(net) OVER (PARTITION BY token ORDER BY day ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,0)) AS supply
FROM d
