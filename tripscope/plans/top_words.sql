-- requires: word_counts
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM word_counts ORDER BY rank LIMIT 20
