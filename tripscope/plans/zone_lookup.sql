-- The zone lookup with its key read as a whole number.
SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS zone_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
