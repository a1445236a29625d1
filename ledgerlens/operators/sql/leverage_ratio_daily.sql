-- Daily collateral, debt and leverage of the product contract.
WITH b AS (SELECT DISTINCT * FROM balances_daily WHERE wallet_address = (SELECT token_address FROM products WHERE symbol = 'NTVLX2')),
x AS (SELECT CAST(day AT TIME ZONE 'UTC' AS DATE) AS day,
             SUM(amount) FILTER (WHERE token_address = (SELECT contract_address FROM minute_prices WHERE symbol = 'ASNTV' AND contract_address IS NOT NULL GROUP BY contract_address ORDER BY COUNT(*) DESC, contract_address LIMIT 1)) AS collateral,
             SUM(amount) FILTER (WHERE token_address = (SELECT contract_address FROM minute_prices WHERE symbol = 'VDWNTV' AND contract_address IS NOT NULL GROUP BY contract_address ORDER BY COUNT(*) DESC, contract_address LIMIT 1)) AS debt,
             COUNT(*) FILTER (WHERE token_address = (SELECT contract_address FROM minute_prices WHERE symbol = 'ASNTV' AND contract_address IS NOT NULL GROUP BY contract_address ORDER BY COUNT(*) DESC, contract_address LIMIT 1)) AS nc,
             COUNT(*) FILTER (WHERE token_address = (SELECT contract_address FROM minute_prices WHERE symbol = 'VDWNTV' AND contract_address IS NOT NULL GROUP BY contract_address ORDER BY COUNT(*) DESC, contract_address LIMIT 1)) AS nd
      FROM b GROUP BY 1)
SELECT day, collateral, debt, CASE WHEN collateral <> debt THEN collateral / (collateral - debt) END AS leverage
FROM x WHERE nc > 0 AND nd > 0
