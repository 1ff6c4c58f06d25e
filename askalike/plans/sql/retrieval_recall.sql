-- uses: related_questions, labelled_links
SELECT threshold_pct, count(cosine) AS n_candidates,
    count(*) FILTER (is_duplicate = 1) AS n_duplicates,
    count(*) FILTER (is_duplicate = 0) AS n_non_duplicates,
    count(cosine) FILTER (is_duplicate IS NULL) AS n_unlabelled,
    n_duplicates / (SELECT nullif(sum(is_duplicate), 0) FROM labelled_links WHERE qid_a != qid_b) AS recall
FROM (VALUES (70), (80), (90)) AS thresholds(threshold_pct)
LEFT JOIN related_questions ON round(cosine, 9) >= threshold_pct / 100
LEFT JOIN labelled_links USING (qid_a, qid_b)
GROUP BY threshold_pct
