-- requires: integrated_trips
SELECT CAST(row_number() OVER (
         ORDER BY coalesce(nullif(list_position(['High', 'Medium', 'Low'], pickup_wealth), 0), 4), pickup_wealth,
                  coalesce(nullif(list_position(['Clear/Cloudy', 'Light Rain', 'Heavy Rain/Snow'], weather_severity), 0), 4),
                  weather_severity) AS INTEGER) AS row_order,
       pickup_wealth, weather_severity, airport_trips
FROM (SELECT pickup_wealth, weather_severity, count(*) AS airport_trips
      FROM integrated_trips WHERE strpos(dropoff_zone, 'Airport') > 0 GROUP BY 1, 2)
WHERE pickup_wealth IS NOT NULL AND weather_severity IS NOT NULL
ORDER BY 1
