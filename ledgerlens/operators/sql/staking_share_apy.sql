-- Pooled assets per share of each oracle report and annualised yield.
WITH reports AS (SELECT DISTINCT * FROM protocol_logs WHERE event_name = 'PostTotalShares'),
rated AS (SELECT DISTINCT ON (evt_block_time, evt_tx_hash) evt_block_time AT TIME ZONE 'UTC' AS evt_block_time, evt_tx_hash,
                 CASE WHEN CAST(args.total_shares AS DOUBLE) <> 0
                      THEN CAST(args.total_pooled AS DOUBLE) / CAST(args.total_shares AS DOUBLE) END AS rate
          FROM reports),
apy AS (SELECT evt_block_time, evt_tx_hash, rate,
               CASE WHEN lag(rate) OVER w <> 0 THEN power(rate / lag(rate) OVER w, 365) - 1 END AS apy
        FROM rated WINDOW w AS (ORDER BY evt_block_time, evt_tx_hash))
SELECT * FROM apy
