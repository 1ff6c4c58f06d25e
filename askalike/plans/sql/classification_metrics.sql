-- uses: pair_distances
WITH scored AS (
    SELECT is_duplicate AS y, round(cos_similarity, 6) AS p FROM question_pairs JOIN pair_distances USING (id)
), ranked AS (
    SELECT *, least(greatest(p, 1e-15), 1 - 1e-15) AS clipped,
        rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2 AS mean_rank
    FROM scored
)
SELECT count(*) AS n_pairs, avg(((p > 0.5) = (y = 1))::INTEGER) AS accuracy,
    (sum(y * mean_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc,
    avg(-(y * ln(clipped) + (1 - y) * ln(1 - clipped))) AS log_loss
FROM ranked
