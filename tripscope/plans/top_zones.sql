SELECT CAST(row_number() OVER (ORDER BY count DESC, Borough NULLS FIRST, Zone NULLS FIRST) AS INTEGER) AS rank,
       Borough, Zone, count
FROM (
  SELECT z.Borough, z.Zone, count(*) AS count
  FROM taxi_trips t LEFT JOIN taxi_zones z ON t.PULocationID = TRY_CAST(trim(z.LocationID) AS BIGINT)
  GROUP BY 1, 2
) ORDER BY rank LIMIT 10
