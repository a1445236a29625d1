-- One row per trade key, first by all columns, project normalised.
WITH trades AS (
  SELECT * EXCLUDE (rn) REPLACE (lower(trim(project)) AS project) FROM (
    SELECT block_time AT TIME ZONE 'UTC' AS block_time, tx_hash, trace_address, evt_index, project, version, trader,
           token_a_address, token_a_amount, token_b_address, token_b_amount,
           row_number() OVER (PARTITION BY tx_hash, trace_address, evt_index
                              ORDER BY block_time NULLS LAST, project NULLS LAST, version NULLS LAST, trader NULLS LAST,
                                       token_a_address NULLS LAST, token_a_amount NULLS LAST, token_b_address NULLS LAST,
                                       token_b_amount NULLS LAST) AS rn
    FROM dex_trades) WHERE rn = 1)
SELECT * FROM trades
