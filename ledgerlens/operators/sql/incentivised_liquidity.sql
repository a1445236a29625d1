-- Daily split of the product held in its pool into staked and other liquidity.
WITH t AS (SELECT DISTINCT * FROM token_transfers WHERE contract_address = (SELECT DISTINCT address FROM address_labels WHERE trim(name) = 'NTVLX2-WNTV LP') AND value IS NOT NULL),
st AS (SELECT (SELECT DISTINCT address FROM address_labels WHERE trim(name) = 'NTVLX2-WNTV LP Staking') AS s),
d AS (SELECT CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day,
             SUM(CASE WHEN from_address = from_hex(repeat('00', 20)) THEN CAST(value AS DOUBLE) / 1e18 ELSE 0 END)
           - SUM(CASE WHEN to_address = from_hex(repeat('00', 20)) THEN CAST(value AS DOUBLE) / 1e18 ELSE 0 END) AS lp_net,
             SUM(CASE WHEN to_address = (SELECT s FROM st) THEN CAST(value AS DOUBLE) / 1e18 ELSE 0 END)
           - SUM(CASE WHEN from_address = (SELECT s FROM st) THEN CAST(value AS DOUBLE) / 1e18 ELSE 0 END) AS staked_net
      FROM t GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(CAST(MIN(day) AS TIMESTAMP), TIMESTAMP '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS day FROM d),
r AS (SELECT s.day, COALESCE(d.lp_net, 0) AS lp_net, COALESCE(d.staked_net, 0) AS staked_net,
             SUM(COALESCE(d.lp_net, 0)) OVER w AS lp_total, SUM(COALESCE(d.staked_net, 0)) OVER w AS staked_total
      FROM s LEFT JOIN d ON d.day = s.day WINDOW w AS (ORDER BY s.day ROWS UNBOUNDED PRECEDING)),
p AS (SELECT CAST(day AT TIME ZONE 'UTC' AS DATE) AS day, SUM(amount) AS pooled
      FROM (SELECT DISTINCT * FROM balances_daily WHERE wallet_address = (SELECT DISTINCT address FROM address_labels WHERE trim(name) = 'NTVLX2-WNTV Pool') AND token_address = (SELECT token_address FROM products WHERE symbol = 'NTVLX2')) GROUP BY 1),
j AS (SELECT r.*, CASE WHEN lp_total <> 0 THEN staked_total / lp_total END AS share, p.pooled FROM r LEFT JOIN p ON p.day = r.day)
SELECT day, lp_net, staked_net, lp_total, staked_total, share, pooled, pooled * share AS incentivised,
       pooled - pooled * share AS other FROM j
