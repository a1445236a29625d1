-- Monthly budget of 1000 shared among the stakers of the LP token, by amount and time staked.
WITH st AS (SELECT (SELECT DISTINCT address FROM address_labels WHERE trim(name) = 'NTVLX2-WNTV LP Staking') AS s),
t AS (SELECT DISTINCT * FROM token_transfers WHERE value IS NOT NULL AND evt_block_time < TIMESTAMPTZ '2023-01-01 00:00:00+00'
        AND contract_address = (SELECT DISTINCT address FROM address_labels WHERE trim(name) = 'NTVLX2-WNTV LP')),
legs AS (SELECT from_address AS wallet, evt_block_time AT TIME ZONE 'UTC' AS since, value FROM t WHERE to_address = (SELECT s FROM st)
         UNION ALL SELECT to_address, evt_block_time AT TIME ZONE 'UTC', -value FROM t WHERE from_address = (SELECT s FROM st)),
changes AS (SELECT wallet, since, SUM(value) AS change FROM legs
            WHERE wallet NOT IN (from_hex(repeat('00', 20)), (SELECT s FROM st)) GROUP BY wallet, since),
stakes AS (SELECT wallet, since, COALESCE(LEAD(since) OVER w, TIMESTAMP '2023-01-01') AS until,
                  GREATEST(CAST(SUM(change) OVER w AS DOUBLE) / 1e18, 0) AS stake
           FROM changes WINDOW w AS (PARTITION BY wallet ORDER BY since)),
months AS (SELECT unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2022-12-01', INTERVAL 1 MONTH)) AS month),
earned AS (SELECT CAST(month AS DATE) AS month, wallet,
                  SUM(stake * (epoch_us(LEAST(until, month + INTERVAL 1 MONTH)) - epoch_us(GREATEST(since, month))) / 86400e6) AS stake_days
           FROM stakes JOIN months ON since < month + INTERVAL 1 MONTH AND until > month GROUP BY ALL)
SELECT month, wallet, stake_days, stake_days / SUM(stake_days) OVER (PARTITION BY month) AS share,
       1000 * stake_days / SUM(stake_days) OVER (PARTITION BY month) AS reward
FROM earned WHERE stake_days > 0
