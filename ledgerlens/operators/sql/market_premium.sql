-- Premium of the pool's USD price over NAV at each hour start.
WITH prod AS (SELECT token_address AS p FROM products WHERE symbol = 'NTVLX2'),
c AS (SELECT (SELECT contract_address FROM minute_prices WHERE symbol = 'ASNTV' AND contract_address IS NOT NULL GROUP BY contract_address ORDER BY COUNT(*) DESC, contract_address LIMIT 1) AS a),
dbt AS (SELECT (SELECT contract_address FROM minute_prices WHERE symbol = 'VDWNTV' AND contract_address IS NOT NULL GROUP BY contract_address ORDER BY COUNT(*) DESC, contract_address LIMIT 1) AS a),
tt AS (SELECT DISTINCT * FROM token_transfers
       WHERE value IS NOT NULL AND contract_address IN ((SELECT a FROM c), (SELECT a FROM dbt))),
flows AS (SELECT date_trunc('minute', evt_block_time AT TIME ZONE 'UTC') AS minute, contract_address AS token, 'in' AS dir, value
          FROM tt WHERE to_address = (SELECT p FROM prod)
          UNION
          SELECT date_trunc('minute', evt_block_time AT TIME ZONE 'UTC'), contract_address, 'out', value
          FROM tt WHERE from_address = (SELECT p FROM prod)),
fm AS (SELECT minute,
              SUM(CASE WHEN token = (SELECT a FROM c) THEN (CASE WHEN dir = 'in' THEN 1 ELSE -1 END) * (CAST(value AS DOUBLE) / 1e18) ELSE 0 END) AS dc,
              SUM(CASE WHEN token = (SELECT a FROM dbt) THEN (CASE WHEN dir = 'in' THEN 1 ELSE -1 END) * (CAST(value AS DOUBLE) / 1e18) ELSE 0 END) AS dd
       FROM flows GROUP BY minute),
il AS (SELECT DISTINCT * FROM issuance_logs),
sm AS (SELECT date_trunc('minute', l.evt_block_time AT TIME ZONE 'UTC') AS minute,
              SUM(CASE WHEN l.direction = 'issue' THEN 1 ELSE -1 END * (CAST(l.quantity AS DOUBLE) / 1e18)) AS ds
       FROM il l JOIN products p ON l.set_token = p.token_address
        AND ((l.module = 'basic' AND p.issuance_model = 'Standard') OR (l.module IN ('debt', 'debt_v2') AND p.issuance_model = 'Debt'))
       WHERE p.symbol = 'NTVLX2' GROUP BY 1),
pr AS (SELECT minute AT TIME ZONE 'UTC' AS minute,
              AVG(price) FILTER (WHERE contract_address = (SELECT a FROM c)) AS pc,
              AVG(price) FILTER (WHERE contract_address = (SELECT a FROM dbt)) AS pd,
              AVG(price) FILTER (WHERE contract_address IS NULL AND symbol = 'NTV') AS pn
       FROM (SELECT DISTINCT * FROM minute_prices) WHERE price IS NOT NULL GROUP BY 1),
bounds AS (SELECT MIN(minute) AS lo, TIMESTAMP '2022-12-31 23:59:00' AS hi FROM fm),
allm AS (SELECT unnest(generate_series((SELECT lo FROM bounds), (SELECT hi FROM bounds), INTERVAL 1 MINUTE)) AS minute
         UNION SELECT minute FROM sm WHERE minute <= (SELECT hi FROM bounds)
         UNION SELECT minute FROM pr WHERE minute <= (SELECT hi FROM bounds)),
x AS (SELECT a.minute,
             SUM(COALESCE(fm.dc, 0)) OVER w AS cu, SUM(COALESCE(fm.dd, 0)) OVER w AS du, SUM(COALESCE(sm.ds, 0)) OVER w AS su,
             last_value(pr.pc IGNORE NULLS) OVER w AS pc, last_value(pr.pd IGNORE NULLS) OVER w AS pd,
             last_value(pr.pn IGNORE NULLS) OVER w AS pn
      FROM allm a LEFT JOIN fm ON fm.minute = a.minute LEFT JOIN sm ON sm.minute = a.minute LEFT JOIN pr ON pr.minute = a.minute
      WINDOW w AS (ORDER BY a.minute ROWS UNBOUNDED PRECEDING)),
nav AS (SELECT minute, cu AS collateral_units, du AS debt_units, su AS supply, cu * pc - du * pd AS aum_usd,
               (cu * pc - du * pd) / NULLIF(pn, 0) AS aum_native,
               (cu * pc - du * pd) / NULLIF(su, 0) AS nav_usd,
               ((cu * pc - du * pd) / NULLIF(pn, 0)) / NULLIF(su, 0) AS nav_native
        FROM x WHERE minute >= (SELECT lo FROM bounds)),
sw AS (SELECT contract_address AS pool, date_trunc('hour', evt_block_time AT TIME ZONE 'UTC') AS hour,
              abs(CAST(amount1 AS DOUBLE)) / abs(CAST(amount0 AS DOUBLE)) AS ratio
       FROM (SELECT DISTINCT * FROM pool_logs WHERE event_name = 'swap' AND contract_address = (SELECT DISTINCT address FROM address_labels WHERE trim(name) = 'NTVLX2-WNTV Pool')) WHERE amount0 <> 0),
nat AS (SELECT date_trunc('hour', minute AT TIME ZONE 'UTC') AS hour, AVG(price) AS nu
        FROM (SELECT DISTINCT * FROM minute_prices WHERE symbol = 'NTV') WHERE price IS NOT NULL GROUP BY 1),
fh AS (SELECT pool, sw.hour, AVG(ratio) AS np, AVG(ratio * nu) AS up FROM sw LEFT JOIN nat ON nat.hour = sw.hour GROUP BY ALL),
fsp AS (SELECT pool, unnest(generate_series(MIN(hour), TIMESTAMP '2022-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour FROM fh GROUP BY pool),
feed AS (SELECT fsp.pool, fsp.hour,
                last_value(fh.np IGNORE NULLS) OVER w AS native_price,
                last_value(fh.up IGNORE NULLS) OVER w AS usd_price
         FROM fsp LEFT JOIN fh ON fh.pool = fsp.pool AND fh.hour = fsp.hour
         WINDOW w AS (PARTITION BY fsp.pool ORDER BY fsp.hour ROWS UNBOUNDED PRECEDING))
SELECT n.minute AS hour, n.nav_usd, f.usd_price AS market_price_usd,
       (f.usd_price - n.nav_usd) / NULLIF(n.nav_usd, 0) AS premium
FROM nav n JOIN feed f ON f.hour = n.minute
