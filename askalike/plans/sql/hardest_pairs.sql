-- uses: pair_distances, tfidf_sublinear
SELECT id, is_duplicate,
    row_number() OVER (
        PARTITION BY is_duplicate ORDER BY round(cos_similarity, 9) * (2 * is_duplicate - 1), id)::INTEGER AS rank,
    cos_similarity, question1, question2
FROM question_pairs JOIN pair_distances USING (id)
WHERE id IN (SELECT id FROM tfidf_sublinear GROUP BY id HAVING count(DISTINCT side) = 2)
QUALIFY rank <= 100
