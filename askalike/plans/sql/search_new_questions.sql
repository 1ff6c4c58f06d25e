-- uses: new_question_weights, searchable_weights
WITH matches AS (
    SELECT a.qid, b.qid AS match_qid, sum(a.weight * b.weight) AS cosine
    FROM new_question_weights a JOIN searchable_weights b ON a.term = b.term AND a.qid != b.qid
    GROUP BY 1, 2
    HAVING round(cosine, 9) >= 0.5
)
SELECT qid, row_number() OVER (PARTITION BY qid ORDER BY round(cosine, 9) DESC, match_qid)::INTEGER AS rank,
    match_qid, cosine
FROM matches
QUALIFY rank <= 5
