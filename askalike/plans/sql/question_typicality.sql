-- uses: main_texts, tfidf_plain
WITH sums AS (
    SELECT a.qid, fsum(a.weight * b.weight) AS total
    FROM tfidf_plain a JOIN tfidf_plain b ON a.term = b.term AND a.qid != b.qid
    GROUP BY a.qid
)
SELECT qid, coalesce(total, 0) / nullif(count(*) OVER () - 1, 0) AS mean_cosine
FROM main_texts LEFT JOIN sums USING (qid)
