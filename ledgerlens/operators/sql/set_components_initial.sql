-- Initial components and units of each created product token, paired by position.
WITH c AS (SELECT DISTINCT * FROM protocol_logs WHERE event_name = 'SetTokenCreated'),
a AS (SELECT args.set_token AS set_token, evt_block_time AT TIME ZONE 'UTC' AS created_at,
             COALESCE(args.components, []) AS comps, COALESCE(args.units, []) AS units FROM c)
SELECT set_token, created_at, CAST(i AS INTEGER) AS position, comps[i] AS component, units[i] AS unit
FROM a, range(1, greatest(len(comps), len(units)) + 1) r(i)
