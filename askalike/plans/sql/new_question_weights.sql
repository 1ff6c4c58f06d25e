-- uses: question_idf
WITH terms AS (
    SELECT qid, asked_at, unnest(regexp_extract_all(lower(question), '[\p{L}\p{N}_]{2,}')) AS term
    FROM (SELECT DISTINCT * FROM new_questions)
)
SELECT qid, asked_at, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY qid)) AS weight
FROM (SELECT qid, asked_at, term, sum(idf) AS raw FROM terms JOIN question_idf USING (term) GROUP BY ALL)
