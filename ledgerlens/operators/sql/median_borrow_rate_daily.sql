-- Daily discrete median borrow rate of the borrowed asset, variable mode.
WITH borrows AS (SELECT DISTINCT * FROM protocol_logs WHERE event_name = 'Borrow'),
med AS (SELECT CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day,
               quantile_disc(CAST(args.borrow_rate AS DOUBLE) / 1e27, 0.5) AS median_rate, COUNT(*) AS borrows
        FROM borrows WHERE args.reserve = (SELECT contract_address FROM minute_prices WHERE symbol = 'WNTV' AND contract_address IS NOT NULL GROUP BY contract_address ORDER BY COUNT(*) DESC, contract_address LIMIT 1) AND args.rate_mode = '2' AND args.borrow_rate IS NOT NULL
        GROUP BY 1)
SELECT * FROM med
