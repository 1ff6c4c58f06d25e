-- uses: side_tokens
SELECT id, max(stripped) FILTER (side = 1) AS stripped1, max(stripped) FILTER (side = 2) AS stripped2
FROM side_tokens
GROUP BY id
