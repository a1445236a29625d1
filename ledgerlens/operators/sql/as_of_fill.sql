-- Latest staking yield and median borrow rate on or before each day.
WITH reports AS (SELECT DISTINCT * FROM protocol_logs WHERE event_name = 'PostTotalShares'),
rated AS (SELECT DISTINCT ON (evt_block_time, evt_tx_hash) evt_block_time AT TIME ZONE 'UTC' AS evt_block_time, evt_tx_hash,
                 CASE WHEN CAST(args.total_shares AS DOUBLE) <> 0
                      THEN CAST(args.total_pooled AS DOUBLE) / CAST(args.total_shares AS DOUBLE) END AS rate
          FROM reports),
apy AS (SELECT evt_block_time, evt_tx_hash, rate,
               CASE WHEN lag(rate) OVER w <> 0 THEN power(rate / lag(rate) OVER w, 365) - 1 END AS apy
        FROM rated WINDOW w AS (ORDER BY evt_block_time, evt_tx_hash)),
borrows AS (SELECT DISTINCT * FROM protocol_logs WHERE event_name = 'Borrow'),
med AS (SELECT CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day,
               quantile_disc(CAST(args.borrow_rate AS DOUBLE) / 1e27, 0.5) AS median_rate, COUNT(*) AS borrows
        FROM borrows WHERE args.reserve = (SELECT contract_address FROM minute_prices WHERE symbol = 'WNTV' AND contract_address IS NOT NULL GROUP BY contract_address ORDER BY COUNT(*) DESC, contract_address LIMIT 1) AND args.rate_mode = '2' AND args.borrow_rate IS NOT NULL
        GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2021-04-01', TIMESTAMP '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
filled AS (
  SELECT d.day,
         (SELECT a.apy FROM apy a WHERE CAST(a.evt_block_time AS DATE) <= d.day
          ORDER BY a.evt_block_time DESC, a.evt_tx_hash DESC LIMIT 1) AS apy,
         (SELECT m.median_rate FROM med m WHERE m.day <= d.day ORDER BY m.day DESC LIMIT 1) AS borrow_rate
  FROM days d)
SELECT * FROM filled
