SELECT id, is_duplicate, 1 AS side, qid1 AS qid, question1 AS text FROM question_pairs
UNION ALL
SELECT id, is_duplicate, 2, qid2, question2 FROM question_pairs
