-- uses: sides, labelled_links
SELECT 'missing_text' AS check_name, count(*) AS n FROM question_pairs WHERE question1 IS NULL OR question2 IS NULL
UNION ALL SELECT 'self_pair', count(*) FROM question_pairs WHERE qid1 = qid2
UNION ALL SELECT 'qid_without_text', count(*) FROM (SELECT qid FROM sides GROUP BY qid HAVING count(text) = 0)
UNION ALL SELECT 'qid_with_several_texts', count(*)
    FROM (SELECT qid FROM sides GROUP BY qid HAVING count(DISTINCT text) > 1)
UNION ALL SELECT 'text_with_several_qids', count(text)
    FROM (SELECT text FROM sides GROUP BY text HAVING count(DISTINCT qid) > 1)
UNION ALL SELECT 'repeated_pair', count(*) FROM labelled_links WHERE n_rows > 1
UNION ALL SELECT 'conflicting_labels', count(*) FROM labelled_links WHERE n_labels > 1
