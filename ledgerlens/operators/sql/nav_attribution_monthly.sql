-- Monthly change of every product's net asset value by component, split into price changes and changed holdings.
WITH pos AS (SELECT DISTINCT ON (day, set_address, component_address) CAST(day AT TIME ZONE 'UTC' AS DATE) AS day, set_address, component_address, real_units
             FROM set_positions),
means AS (SELECT contract_address AS token, CAST(minute AT TIME ZONE 'UTC' AS DATE) AS day, AVG(price) AS price
          FROM (SELECT DISTINCT * FROM minute_prices) WHERE price IS NOT NULL AND contract_address IS NOT NULL GROUP BY ALL),
days AS (SELECT set_address, pos.day FROM pos ASOF LEFT JOIN means ON pos.component_address = means.token AND pos.day >= means.day
         GROUP BY ALL HAVING COUNT(real_units * price) = COUNT(*)),
steps AS (SELECT set_address, day AS d0, LEAD(day) OVER (PARTITION BY set_address ORDER BY day) AS d1 FROM days),
grid AS (SELECT s.*, c.component_address FROM steps s JOIN (SELECT DISTINCT set_address, component_address FROM pos) c USING (set_address) WHERE d1 IS NOT NULL),
units AS (SELECT g.*, a.real_units AS u0, b.real_units AS u1 FROM grid g
          LEFT JOIN pos a ON a.set_address = g.set_address AND a.component_address = g.component_address AND a.day = d0
          LEFT JOIN pos b ON b.set_address = g.set_address AND b.component_address = g.component_address AND b.day = d1
          WHERE a.day IS NOT NULL OR b.day IS NOT NULL),
priced AS (SELECT u.*, m.price AS p0 FROM units u ASOF LEFT JOIN means m ON u.component_address = m.token AND u.d0 >= m.day),
both_priced AS (SELECT p.*, m.price AS p1 FROM priced p ASOF LEFT JOIN means m ON p.component_address = m.token AND p.d1 >= m.day)
SELECT set_address, component_address, CAST(date_trunc('month', d1) AS DATE) AS month,
       SUM(CASE WHEN COALESCE(u0, 0) = 0 THEN 0 ELSE u0 * (p1 - p0) END) AS price_effect_usd,
       SUM((COALESCE(u1, 0) - COALESCE(u0, 0)) * p1) AS units_effect_usd
FROM both_priced GROUP BY ALL
