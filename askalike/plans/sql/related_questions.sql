-- uses: searchable_weights
-- Every two questions that share a term are compared, with no pruning.
SELECT a.qid AS qid_a, b.qid AS qid_b, sum(a.weight * b.weight) AS cosine
FROM searchable_weights a JOIN searchable_weights b ON a.term = b.term AND a.qid < b.qid
GROUP BY 1, 2
HAVING round(cosine, 9) >= 0.5
