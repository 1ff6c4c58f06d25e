-- uses: pair_distances
WITH scored AS (
    SELECT is_duplicate AS y, round(cos_similarity * 1e6)::INTEGER AS threshold_ppm
    FROM question_pairs JOIN pair_distances USING (id)
), counted AS (
    SELECT DISTINCT threshold_ppm,
        (sum(y) OVER (ORDER BY threshold_ppm DESC))::BIGINT AS tp,
        (sum(1 - y) OVER (ORDER BY threshold_ppm DESC))::BIGINT AS fp
    FROM scored
)
SELECT *, tp / (tp + fp) AS precision,
    tp / nullif(max(tp) OVER (), 0) AS recall, fp / nullif(max(fp) OVER (), 0) AS fp_rate
FROM counted
