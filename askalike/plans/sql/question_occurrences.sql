-- uses: sides
SELECT qid, count(*) FILTER (side = 1) AS n_left, count(*) FILTER (side = 2) AS n_right, count(*) AS n
FROM sides
GROUP BY qid
