-- Controller factories with address-book namespace and name, or NOT DECODED.
WITH f AS (SELECT DISTINCT factory FROM (
             SELECT unnest(args.factories) AS factory FROM protocol_logs WHERE event_name = 'ControllerInitialized'
             UNION ALL
             SELECT args.factory FROM protocol_logs WHERE event_name = 'FactoryAdded') WHERE factory IS NOT NULL),
l AS (SELECT DISTINCT address, namespace, name FROM address_labels)
SELECT DISTINCT f.factory, COALESCE(l.namespace, 'NOT DECODED') AS namespace, COALESCE(l.name, 'NOT DECODED') AS name
FROM f LEFT JOIN l ON l.address = f.factory
