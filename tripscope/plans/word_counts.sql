SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(value), '[^a-z'']+')) AS word FROM corpus_lines)
WHERE length(word) > 0
GROUP BY 1
