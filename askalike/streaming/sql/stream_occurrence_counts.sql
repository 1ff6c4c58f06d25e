-- uses: question_occurrences
SELECT n, count(*) AS n_questions FROM question_occurrences GROUP BY n
