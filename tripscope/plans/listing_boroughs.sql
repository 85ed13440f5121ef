-- requires: clean_housing
-- Cleaned listings with the borough named by their sublocality, Unknown dropped.
SELECT * FROM (
  SELECT *,
         CASE WHEN strpos(SUBLOCALITY, 'Manhattan') > 0 OR strpos(SUBLOCALITY, 'New York') > 0 THEN 'Manhattan'
              WHEN strpos(SUBLOCALITY, 'Brooklyn') > 0 OR strpos(SUBLOCALITY, 'Kings') > 0 THEN 'Brooklyn'
              WHEN strpos(SUBLOCALITY, 'Queens') > 0 THEN 'Queens'
              WHEN strpos(SUBLOCALITY, 'Bronx') > 0 THEN 'Bronx'
              WHEN strpos(SUBLOCALITY, 'Staten') > 0 OR strpos(SUBLOCALITY, 'Richmond') > 0 THEN 'Staten Island'
              ELSE 'Unknown' END AS borough
  FROM clean_housing
) WHERE borough <> 'Unknown'
