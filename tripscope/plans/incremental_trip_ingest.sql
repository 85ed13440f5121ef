-- requires: clean_trips
SELECT * FROM clean_trips
