-- Running raw reserves of every pool at each day's end up to 2022-12-31.
WITH e AS (SELECT DISTINCT * FROM pool_logs WHERE event_name IN ('swap', 'mint', 'burn')),
c AS (SELECT contract_address AS pool, CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day,
             SUM(CASE WHEN event_name = 'burn' THEN -amount0 ELSE amount0 END) AS d0,
             SUM(CASE WHEN event_name = 'burn' THEN -amount1 ELSE amount1 END) AS d1
      FROM e GROUP BY ALL),
s AS (SELECT pool, CAST(unnest(generate_series(CAST(MIN(day) AS TIMESTAMP), TIMESTAMP '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS day
      FROM c GROUP BY pool)
SELECT s.pool, s.day,
       CAST(SUM(COALESCE(c.d0, 0)) OVER w AS DECIMAL(38,0)) AS reserve0,
       CAST(SUM(COALESCE(c.d1, 0)) OVER w AS DECIMAL(38,0)) AS reserve1
FROM s LEFT JOIN c ON c.pool = s.pool AND c.day = s.day
WINDOW w AS (PARTITION BY s.pool ORDER BY s.day ROWS UNBOUNDED PRECEDING)
