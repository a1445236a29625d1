-- Daily NAV, supply and AUM of every product from all of its components.
WITH pos AS (SELECT DISTINCT ON (day, set_address, component_address) CAST(day AT TIME ZONE 'UTC' AS DATE) AS day, set_address, component_address, real_units
             FROM set_positions),
means AS (SELECT contract_address AS token, CAST(minute AT TIME ZONE 'UTC' AS DATE) AS day, AVG(price) AS price
          FROM (SELECT DISTINCT * FROM minute_prices) WHERE price IS NOT NULL AND contract_address IS NOT NULL GROUP BY ALL),
native AS (SELECT CAST(minute AT TIME ZONE 'UTC' AS DATE) AS day, AVG(price) AS price
           FROM (SELECT DISTINCT * FROM minute_prices) WHERE price IS NOT NULL AND symbol = 'NTV' GROUP BY ALL),
nav AS (SELECT set_address, pos.day, COUNT(*) AS components,
               CASE WHEN COUNT(real_units * price) = COUNT(*) THEN SUM(real_units * price) END AS nav_usd
        FROM pos ASOF LEFT JOIN means ON pos.component_address = means.token AND pos.day >= means.day
        GROUP BY ALL),
mints AS (SELECT contract_address AS token, CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day,
                 SUM(CASE WHEN from_address = from_hex(repeat('00', 20)) THEN value ELSE 0 END
                     - CASE WHEN to_address = from_hex(repeat('00', 20)) THEN value ELSE 0 END) AS net
          FROM (SELECT DISTINCT * FROM token_transfers)
          WHERE value IS NOT NULL AND contract_address IN (SELECT set_address FROM pos) GROUP BY ALL),
supplies AS (SELECT token, day, SUM(net) OVER (PARTITION BY token ORDER BY day) AS supply FROM mints)
SELECT nav.set_address, nav.day, components, nav_usd, nav_usd / NULLIF(native.price, 0) AS nav_native,
       COALESCE(CAST(supply AS DOUBLE), 0) / 1e18 AS supply, nav_usd * COALESCE(CAST(supply AS DOUBLE), 0) / 1e18 AS aum_usd
FROM nav ASOF LEFT JOIN native ON nav.day >= native.day
ASOF LEFT JOIN supplies ON nav.set_address = supplies.token AND nav.day >= supplies.day
