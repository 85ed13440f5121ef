-- requires: clean_trips, clean_weather, dominant_wealth_by_borough
-- One row per cleaned trip and matching weather hour, with the places at both ends.
WITH places AS (SELECT LocationID AS place, Borough AS borough_name, Zone AS zone_name FROM taxi_zones),
hourly AS (SELECT date AS pickup_date, hour AS pickup_hour, temperature, precipitation, weather_severity FROM clean_weather)
SELECT trip.*, hourly.temperature, hourly.precipitation, hourly.weather_severity,
       origin.borough_name AS pickup_borough, origin.zone_name AS pickup_zone,
       target.borough_name AS dropoff_borough, target.zone_name AS dropoff_zone,
       tier.dominant_wealth AS pickup_wealth
FROM clean_trips AS trip
INNER JOIN hourly USING (pickup_date, pickup_hour)
INNER JOIN places AS origin ON origin.place = trip.PULocationID::VARCHAR
INNER JOIN places AS target ON target.place = trip.DOLocationID::VARCHAR
LEFT JOIN dominant_wealth_by_borough AS tier ON tier.borough = origin.borough_name
