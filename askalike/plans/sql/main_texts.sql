-- uses: sides
SELECT qid, coalesce(min(text), 'OK') AS text, count(text) > 0 AS has_text, count(*) AS n
FROM sides
GROUP BY qid
