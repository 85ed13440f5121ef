-- requires: clean_trips, weather_data_lines
SELECT t.*, w.temperature, w.precipitation, w.weather_severity
FROM clean_trips t
JOIN (SELECT DISTINCT date, hour, temperature, precipitation, weather_severity FROM weather_data_lines) w ON w.date = t.pickup_date AND w.hour = t.pickup_hour
