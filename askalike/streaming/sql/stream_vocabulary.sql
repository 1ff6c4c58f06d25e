-- uses: main_texts
WITH questions AS (
    SELECT qid, text FROM main_texts
    UNION SELECT qid, coalesce(question, 'OK') FROM new_questions ANTI JOIN main_texts USING (qid)
)
SELECT term, count(DISTINCT qid) AS df, 1 + ln((1 + (SELECT count(*) FROM questions)) / (1 + df)) AS idf
FROM (SELECT qid, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM questions)
GROUP BY term
