-- uses: cloud_words
SELECT term, count(*) AS n, count(*) / max(count(*)) OVER () AS weight
FROM cloud_words
GROUP BY term
ORDER BY n DESC, term
LIMIT 200
