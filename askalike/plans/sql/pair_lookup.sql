-- uses: main_texts
SELECT id, qid1, qid2, a.text AS text1, b.text AS text2, a.n AS n1, b.n AS n2
FROM question_pairs JOIN main_texts a ON a.qid = qid1 JOIN main_texts b ON b.qid = qid2
