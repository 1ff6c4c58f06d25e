-- uses: question_occurrences
SELECT n_pairs, n_duplicates,
    (SELECT count(*) FROM question_occurrences) AS n_questions,
    (SELECT count(*) FROM question_occurrences WHERE n > 1) AS n_repeated,
    CASE WHEN p IN (0, 1) THEN 0 ELSE -(p * ln(p) + (1 - p) * ln(1 - p)) END AS baseline_log_loss
FROM (
    SELECT count(*) AS n_pairs, count(*) FILTER (is_duplicate = 1) AS n_duplicates, avg(is_duplicate) AS p
    FROM question_pairs
)
