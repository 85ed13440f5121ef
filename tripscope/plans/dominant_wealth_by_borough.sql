-- requires: listing_boroughs
-- Most frequent wealth bracket per borough, ties to the lowest label.
SELECT borough, wealth_bracket AS dominant_wealth FROM (
  SELECT borough, wealth_bracket,
         row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, wealth_bracket) AS rn
  FROM listing_boroughs
  GROUP BY borough, wealth_bracket
) WHERE rn = 1
