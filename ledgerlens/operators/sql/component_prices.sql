-- Daily USD and native price of every component the product has held.
WITH comps AS (SELECT DISTINCT c AS component_address FROM (
                 SELECT unnest(args.components) AS c FROM protocol_logs
                 WHERE event_name = 'SetTokenCreated' AND args.set_token = (SELECT token_address FROM products WHERE symbol = 'NTVLX2')
                 UNION ALL
                 SELECT args.component FROM protocol_logs WHERE event_name = 'ComponentAdded' AND contract_address = (SELECT token_address FROM products WHERE symbol = 'NTVLX2'))
               WHERE c IS NOT NULL),
p AS (SELECT DISTINCT * FROM minute_prices WHERE price IS NOT NULL),
u AS (SELECT contract_address AS component_address, CAST(minute AT TIME ZONE 'UTC' AS DATE) AS day, AVG(price) AS usd_price,
             MIN(symbol) AS symbol
      FROM p WHERE contract_address IN (SELECT component_address FROM comps) GROUP BY ALL),
n AS (SELECT CAST(minute AT TIME ZONE 'UTC' AS DATE) AS day, AVG(price) AS nu FROM p WHERE symbol = 'NTV' GROUP BY 1)
SELECT u.day, u.component_address, u.symbol, u.usd_price, u.usd_price / NULLIF(n.nu, 0) AS native_price
FROM u JOIN n ON n.day = u.day
