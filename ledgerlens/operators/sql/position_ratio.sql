-- Collateral and debt positions of the product per day and the collateral's share.
WITH s AS (SELECT DISTINCT ON (day, set_address, component_address) * FROM set_positions WHERE set_address = (SELECT token_address FROM products WHERE symbol = 'NTVLX2')),
n AS (SELECT CAST(day AT TIME ZONE 'UTC' AS DATE) AS day, real_units FROM s WHERE component_symbol = 'ASNTV'),
o AS (SELECT CAST(day AT TIME ZONE 'UTC' AS DATE) AS day, real_units FROM s WHERE component_symbol = 'VDWNTV'),
j AS (SELECT n.day, n.real_units AS num_units, CASE WHEN o.day IS NULL THEN 0 ELSE o.real_units END AS other_units
      FROM n LEFT JOIN o ON o.day = n.day)
SELECT day, num_units, other_units,
       CASE WHEN num_units + other_units <> 0 THEN num_units / (num_units + other_units) END AS ratio FROM j
