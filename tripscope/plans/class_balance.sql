-- requires: model_table
SELECT tipped, count(*) AS count FROM model_table GROUP BY 1 ORDER BY 1
