SELECT id, is_duplicate, question1, question2, count(*) OVER (PARTITION BY is_duplicate) AS n_label
FROM question_pairs
QUALIFY row_number() OVER (PARTITION BY is_duplicate ORDER BY id) <= 10
