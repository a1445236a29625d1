-- One cleaned address-book entry per address.
WITH c AS (SELECT address, lower(trim(label_type)) AS label_type, trim(namespace) AS namespace, trim(name) AS name FROM address_labels),
f AS (SELECT DISTINCT ON (address) address, namespace, name FROM c
      ORDER BY address, label_type ASC NULLS LAST, namespace ASC NULLS LAST, name ASC NULLS LAST),
t AS (SELECT address, list_sort(list_distinct(list(label_type) FILTER (WHERE label_type <> ''))) AS label_types FROM c GROUP BY address)
SELECT t.address, COALESCE(t.label_types, []) AS label_types, list_contains(COALESCE(t.label_types, []), 'contract') AS is_contract,
       f.namespace, f.name
FROM t JOIN f USING (address)
