-- Staked, unstaked and current LP position per wallet in the staking contract.
WITH t AS (SELECT DISTINCT * FROM token_transfers
           WHERE contract_address = (SELECT DISTINCT address FROM address_labels WHERE trim(name) = 'NTVLX2-WNTV LP') AND value IS NOT NULL
             AND evt_block_time <= TIMESTAMPTZ '2022-12-31 23:59:59+00'),
st AS (SELECT (SELECT DISTINCT address FROM address_labels WHERE trim(name) = 'NTVLX2-WNTV LP Staking') AS s),
legs AS (SELECT from_address AS wallet, CAST(value AS DOUBLE) / 1e18 AS staked, 0.0 AS unstaked,
                evt_block_time AT TIME ZONE 'UTC' AS stake_at FROM t WHERE to_address = (SELECT s FROM st)
         UNION ALL
         SELECT to_address, 0.0, CAST(value AS DOUBLE) / 1e18, NULL FROM t WHERE from_address = (SELECT s FROM st))
SELECT wallet, SUM(staked) AS staked, SUM(unstaked) AS unstaked, SUM(staked) - SUM(unstaked) AS position,
       MIN(stake_at) AS first_stake_at
FROM legs GROUP BY wallet
