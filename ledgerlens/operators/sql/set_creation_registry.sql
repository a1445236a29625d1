-- Every created product token with initial and later-added component counts.
WITH c AS (SELECT DISTINCT * FROM protocol_logs WHERE event_name = 'SetTokenCreated'),
first AS (SELECT DISTINCT ON (args.set_token) args.set_token AS set_token, evt_block_time AT TIME ZONE 'UTC' AS created_at,
                 COALESCE(args.components, []) AS comps, COALESCE(args.units, []) AS units
          FROM c ORDER BY args.set_token, evt_block_time),
init AS (SELECT set_token, unnest(comps) AS component FROM first),
added AS (SELECT contract_address AS set_token, COUNT(DISTINCT args.component) AS added_components FROM protocol_logs p
          WHERE event_name = 'ComponentAdded' AND args.component IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM init i WHERE i.set_token = p.contract_address AND i.component = p.args.component)
          GROUP BY 1)
SELECT f.set_token, pr.symbol, f.created_at,
       CAST(len(list_distinct(list_filter(f.comps, lambda x: x IS NOT NULL))) AS INTEGER) AS initial_components,
       len(f.units) < len(f.comps) AS units_missing, COALESCE(a.added_components, 0) AS added_components
FROM first f LEFT JOIN added a USING (set_token) LEFT JOIN products pr ON pr.token_address = f.set_token
