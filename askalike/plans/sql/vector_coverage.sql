-- uses: side_tokens, word_vectors_unit
SELECT word, count(*) AS n_occurrences, count(DISTINCT id) AS n_pairs,
    word IN (SELECT lower(word) FROM word_vectors_unit) AS other_case
FROM (SELECT id, unnest(words) AS word FROM side_tokens) ANTI JOIN word_vectors_unit USING (word)
GROUP BY word
