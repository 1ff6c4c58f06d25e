SELECT qid1 AS here, qid2 AS there FROM question_pairs WHERE is_duplicate = 1
UNION
SELECT qid2, qid1 FROM question_pairs WHERE is_duplicate = 1
