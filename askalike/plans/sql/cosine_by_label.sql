-- uses: pair_distances
SELECT is_duplicate, count(*) AS n_pairs, avg(cos_similarity) AS mean_cosine, median(cos_similarity) AS median_cosine,
    avg(euclidean_dis) AS mean_euclidean, avg(braycurtis_dis) AS mean_braycurtis
FROM question_pairs JOIN pair_distances USING (id)
GROUP BY is_duplicate
