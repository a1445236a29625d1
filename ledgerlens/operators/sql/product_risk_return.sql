-- Return, volatility and deepest fall of every product over 30, 90 and 365 days.
WITH priced AS (SELECT DISTINCT * FROM minute_prices WHERE price > 0),
ticks AS (SELECT p.symbol AS asset, minute AT TIME ZONE 'UTC' AS minute, price FROM priced JOIN products p ON p.token_address = contract_address
          UNION ALL SELECT 'native asset', minute AT TIME ZONE 'UTC', price FROM priced WHERE symbol = 'NTV'),
closes AS (SELECT asset, CAST(minute AS DATE) AS day, AVG(price) AS close FROM ticks
           WHERE minute IN (SELECT MAX(minute) FROM ticks o WHERE o.asset = ticks.asset GROUP BY CAST(o.minute AS DATE)) GROUP BY ALL),
grid AS (SELECT asset, n AS period_days, CAST(unnest(generate_series(DATE '2022-12-31' - CAST(n AS INTEGER), DATE '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS day
         FROM (SELECT symbol AS asset FROM products UNION ALL SELECT 'native asset'), (VALUES (30), (90), (365)) v(n)),
filled AS (SELECT grid.asset, period_days, grid.day, close FROM grid ASOF LEFT JOIN closes ON grid.asset = closes.asset AND grid.day >= closes.day),
steps AS (SELECT *, ln(close) - ln(lag(close) OVER w) AS change, 1 - close / MAX(close) OVER w AS fall
          FROM filled WINDOW w AS (PARTITION BY asset, period_days ORDER BY day)),
measures AS (SELECT asset, period_days, COUNT(*) = COUNT(close) AS complete, last(close ORDER BY day) / first(close ORDER BY day) - 1 AS total_return,
                    stddev_samp(change) * sqrt(365) AS volatility, MAX(fall) AS max_drawdown
             FROM steps GROUP BY ALL)
SELECT m.asset AS symbol, m.period_days, CASE WHEN m.complete THEN m.total_return END AS total_return,
       CASE WHEN b.complete THEN b.total_return END AS native_return,
       CASE WHEN m.complete THEN m.volatility END AS volatility, CASE WHEN m.complete THEN m.max_drawdown END AS max_drawdown
FROM measures m JOIN measures b ON b.asset = 'native asset' AND b.period_days = m.period_days WHERE m.asset <> 'native asset'
