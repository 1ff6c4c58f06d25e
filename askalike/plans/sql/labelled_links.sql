SELECT least(qid1, qid2) AS qid_a, greatest(qid1, qid2) AS qid_b,
    count(*) AS n_rows, count(DISTINCT is_duplicate) AS n_labels, max(is_duplicate) AS is_duplicate
FROM question_pairs
GROUP BY 1, 2
