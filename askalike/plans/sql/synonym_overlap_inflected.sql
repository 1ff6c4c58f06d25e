-- uses: side_tokens, synonym_expansion, unlisted_inflections
WITH gained AS (
    SELECT id, flatten(list(synonyms)) AS synonyms
    FROM (SELECT id, unnest(tokens) AS word FROM side_tokens WHERE side = 1) JOIN unlisted_inflections USING (word)
    GROUP BY id
)
SELECT id, len(list_intersect(clean_tokens, list_concat(expanded, synonyms)))::INTEGER AS num_syn_words
FROM side_tokens JOIN synonym_expansion USING (id) LEFT JOIN gained USING (id)
WHERE side = 2
