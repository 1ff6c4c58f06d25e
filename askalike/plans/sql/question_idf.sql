-- uses: main_texts, question_terms
SELECT term, 1 + ln((1 + (SELECT count(*) FROM main_texts)) / (1 + count(DISTINCT qid))) AS idf
FROM question_terms
GROUP BY term
