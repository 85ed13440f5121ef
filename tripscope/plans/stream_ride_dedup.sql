-- Rows sharing a ride id are identical, so distinct rows are distinct rides.
SELECT DISTINCT * FROM bike_rides
