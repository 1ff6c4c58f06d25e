SELECT token, tag, count(*) AS n_tag, (sum(count(*)) OVER (PARTITION BY token))::BIGINT AS n_total
FROM (SELECT unnest(tokens, recursive := true) FROM tagged_sentences)
WHERE token IS NOT NULL AND tag IS NOT NULL
GROUP BY token, tag
QUALIFY row_number() OVER (PARTITION BY token ORDER BY count(*) DESC, tag) = 1
