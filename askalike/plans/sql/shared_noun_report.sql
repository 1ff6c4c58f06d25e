-- uses: shared_nouns, sides
SELECT noun, count(DISTINCT id) AS n_pairs, count(DISTINCT id) FILTER (is_duplicate = 1) AS n_duplicates,
    avg(is_duplicate) AS duplicate_share, count(DISTINCT qid) AS n_questions
FROM (SELECT id, unnest(shared) AS noun FROM shared_nouns) JOIN sides USING (id)
GROUP BY noun
