-- uses: word_synonyms
WITH RECURSIVE endings(ending, stand_in) AS (
    VALUES ('s', ''), ('es', ''), ('es', 'e'), ('ies', 'y'), ('ves', 'f'), ('men', 'man'), ('ed', ''), ('ed', 'e'),
        ('ing', ''), ('ing', 'e'), ('er', ''), ('er', 'e'), ('est', ''), ('est', 'e')
), unlisted AS (
    SELECT word FROM word_synonyms ANTI JOIN word_forms ON lower(form) = word
), candidates(word, step, base) AS (
    SELECT word, 0, word FROM unlisted
    UNION
    SELECT word, step + 1, left(base, length(base) - length(ending)) || stand_in
    FROM candidates JOIN endings ON ends_with(base, ending)
    WHERE base != ending OR stand_in != ''
), found AS (
    SELECT word, step, base, other.lemma
    FROM candidates JOIN synsets own ON lower(own.lemma) = base JOIN synsets other USING (synset_id)
    QUALIFY step <= greatest(1, min(step) OVER (PARTITION BY word))
)
SELECT word, list_sort(list_distinct(list(base))) AS base_words, min(step)::INTEGER AS n_steps,
    list_sort(list_distinct(list(lemma))) AS synonyms
FROM unlisted LEFT JOIN found USING (word)
GROUP BY word
