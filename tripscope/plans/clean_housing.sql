-- Listings with a parsed price, an area, and a wealth bracket.
WITH h AS (
  SELECT * REPLACE (TRY_CAST(trim(regexp_replace(PRICE, '[$,]', '', 'g')) AS DOUBLE) AS PRICE)
  FROM housing_listings
)
SELECT *,
       CASE WHEN PRICE >= 2000000 THEN 'High' WHEN PRICE >= 750000 THEN 'Medium' ELSE 'Low' END AS wealth_bracket
FROM h
WHERE PRICE IS NOT NULL AND LOCALITY IS NOT NULL AND SUBLOCALITY IS NOT NULL
