-- uses: question_occurrences
WITH bins AS (
    SELECT unnest(generate_series(1, 50))::INTEGER AS bin, a, b
    FROM (
        SELECT min(n) - if(min(n) = max(n), 0.5, 0) AS a, max(n) + if(min(n) = max(n), 0.5, 0) AS b
        FROM question_occurrences
        HAVING count(*) > 0
    )
)
SELECT bin, a + (bin - 1) * (b - a) / 50 AS lo, a + bin * (b - a) / 50 AS hi, count(qid) AS n_questions
FROM bins LEFT JOIN question_occurrences
    ON (n - a) * 50 >= (bin - 1) * (b - a) AND ((n - a) * 50 < bin * (b - a) OR bin = 50)
GROUP BY bin, a, b
