SELECT word, norm, list_transform(vector, lambda x: x / norm) AS unit_vector
FROM (SELECT *, sqrt(list_dot_product(vector::DOUBLE[], vector::DOUBLE[])) AS norm FROM word_vectors)
WHERE norm > 0
