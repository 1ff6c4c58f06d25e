-- uses: side_tokens, word_synonyms
WITH related AS (
    SELECT id, flatten(list(synonyms)) AS synonyms
    FROM (SELECT id, unnest(tokens) AS word FROM side_tokens WHERE side = 1) JOIN word_synonyms USING (word)
    GROUP BY id
)
SELECT id, list_sort(list_distinct(list_concat(tokens, synonyms))) AS expanded
FROM side_tokens LEFT JOIN related USING (id)
WHERE side = 1
