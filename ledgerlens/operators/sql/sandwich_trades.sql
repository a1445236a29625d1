-- Swaps of one trader around others' swaps in the same pool and block.
WITH s AS (
  SELECT l.contract_address AS pool, x.block_number, x.from_address AS trader, l.evt_tx_hash AS tx, l.evt_index AS i, l.amount0 AS a0, l.amount1 AS a1
  FROM (SELECT DISTINCT * FROM pool_logs WHERE event_name = 'swap' AND amount0 <> 0) l JOIN chain_txs x ON x.hash = l.evt_tx_hash),
pairs AS (
  SELECT f.pool, f.block_number, f.trader, f.tx AS front_tx, f.i AS front_index, b.tx AS back_tx, b.i AS back_index,
         (SELECT count(*) FROM s v WHERE v.pool = f.pool AND v.block_number = f.block_number AND v.trader <> f.trader
            AND v.i > f.i AND v.i < b.i AND sign(v.a0) = sign(f.a0)) AS victims,
         -(f.a0 + b.a0) AS gain0, -(f.a1 + b.a1) AS gain1
  FROM s f JOIN s b ON b.pool = f.pool AND b.block_number = f.block_number AND b.trader = f.trader AND b.i > f.i AND b.tx <> f.tx
   AND sign(b.a0) = -sign(f.a0)
  WHERE NOT EXISTS (SELECT 1 FROM s o WHERE o.pool = f.pool AND o.block_number = f.block_number AND o.trader = f.trader AND o.i > f.i AND o.i < b.i))
SELECT * FROM pairs WHERE victims > 0
