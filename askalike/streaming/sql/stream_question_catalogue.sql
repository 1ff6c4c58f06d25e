-- uses: sides
SELECT qid, coalesce(min(text), 'OK') AS text, count(*) AS n, count(*) FILTER (is_duplicate = 1) AS n_duplicate,
    min(id) AS first_pair_id
FROM sides
GROUP BY qid
