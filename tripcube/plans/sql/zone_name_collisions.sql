-- Zone names held by several ids once surrounding white space and case are ignored.
WITH z AS (
  SELECT LocationID, Borough, Zone, lower(regexp_replace(Zone, '^\s+|\s+$', '', 'g')) AS normalized_name
  FROM zone_lookup WHERE Zone IS NOT NULL
)
SELECT normalized_name, list_sort(list(LocationID)) AS location_ids, list_sort(list(DISTINCT Zone)) AS raw_names,
       list_sort(list(DISTINCT Borough) FILTER (WHERE Borough IS NOT NULL)) AS boroughs,
       count(DISTINCT Zone) < count(*) AS exact_merge
FROM z GROUP BY normalized_name HAVING count(*) >= 2
