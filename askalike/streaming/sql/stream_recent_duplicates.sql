-- uses: new_question_weights
SELECT a.qid AS qid_a, b.qid AS qid_b, sum(a.weight * b.weight) AS cosine
FROM new_question_weights a JOIN new_question_weights b ON a.term = b.term AND a.qid < b.qid
WHERE abs(epoch_us(a.asked_at) - epoch_us(b.asked_at)) <= 86400000000
GROUP BY 1, 2
HAVING round(cosine, 9) >= 0.8
