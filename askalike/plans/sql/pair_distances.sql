-- uses: tfidf_sublinear
WITH aligned AS (
    SELECT id, sum(if(side = 1, weight, 0)) AS a, sum(if(side = 2, weight, 0)) AS b
    FROM tfidf_sublinear
    GROUP BY id, term
)
SELECT id, coalesce(sum(a * b), 0) AS cos_similarity, coalesce(sqrt(sum((a - b) ** 2)), 0) AS euclidean_dis,
    sum(abs(a - b)) / sum(a + b) AS braycurtis_dis
FROM question_pairs LEFT JOIN aligned USING (id)
GROUP BY id
