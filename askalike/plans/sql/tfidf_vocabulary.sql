-- uses: side_tokens
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(*) AS df,
    1 + ln((1 + (SELECT count(*) FROM side_tokens)) / (1 + count(*))) AS idf
FROM (SELECT unnest(list_distinct(words)) AS term FROM side_tokens)
WHERE length(term) > 1 AND term NOT IN (SELECT word FROM stop_words WHERE list_name = 'extended')
GROUP BY term
