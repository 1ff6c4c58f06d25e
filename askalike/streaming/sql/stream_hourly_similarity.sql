-- uses: side_weights
WITH cosines AS (
    SELECT id AS test_id, sum(a.weight * b.weight) AS cosine
    FROM side_weights a JOIN side_weights b USING (source, id, term)
    WHERE source = 'incoming' AND a.side = 1 AND b.side = 2
    GROUP BY id
)
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS n_pairs,
    count(*) FILTER (question1 IS NULL OR question2 IS NULL) AS n_missing_text,
    avg(coalesce(cosine, 0)) AS mean_cosine, count(*) FILTER (round(cosine, 9) >= 0.8) AS n_similar
FROM (SELECT DISTINCT * FROM incoming_pairs WHERE sent_at IS NOT NULL) LEFT JOIN cosines USING (test_id)
GROUP BY 1
