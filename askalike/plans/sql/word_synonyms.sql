-- uses: side_tokens
WITH used AS (
    SELECT DISTINCT unnest(tokens) AS word FROM side_tokens
), bases AS (
    SELECT word, word AS base FROM used
    UNION SELECT word, lower(lemma) FROM used JOIN word_forms ON lower(form) = word
)
SELECT word, count(DISTINCT own.synset_id)::INTEGER AS n_synsets,
    list_sort(list_distinct(list(other.lemma))) AS synonyms
FROM bases
LEFT JOIN synsets own ON lower(own.lemma) = base
LEFT JOIN synsets other ON other.synset_id = own.synset_id
GROUP BY word
