-- Daily value weight of every component in every product.
WITH s AS (SELECT CAST(day AT TIME ZONE 'UTC' AS DATE) AS day, set_address, component_address, component_symbol, real_units
           FROM (SELECT DISTINCT ON (day, set_address, component_address) * FROM set_positions) WHERE real_units IS NOT NULL),
p AS (SELECT contract_address AS component_address, CAST(minute AT TIME ZONE 'UTC' AS DATE) AS day, AVG(price) AS price
      FROM (SELECT DISTINCT * FROM minute_prices) WHERE price IS NOT NULL AND contract_address IS NOT NULL GROUP BY ALL),
v AS (SELECT s.*, p.price, s.real_units * p.price AS value FROM s LEFT JOIN p USING (component_address, day))
SELECT day, set_address, component_address, component_symbol, real_units, price, value,
       CASE WHEN price IS NOT NULL AND SUM(value) OVER (PARTITION BY day, set_address) <> 0
            THEN value / SUM(value) OVER (PARTITION BY day, set_address) END AS weight
FROM v
