-- The zone lookup under the role-neutral names.
SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM zone_lookup
