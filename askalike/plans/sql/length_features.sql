-- uses: side_tokens
WITH sized AS (
    SELECT *, coalesce(list_avg(list_transform(tokens, lambda token: length(token))), 0) AS mean FROM side_tokens
)
SELECT id, length(a.clean) / greatest(length(b.clean), 1) AS char_length_ratio,
    a.mean AS q1_ave_token_length, b.mean AS q2_ave_token_length, abs(a.mean - b.mean) AS diff_ave_token_length,
    abs(len(a.tokens) - len(b.tokens))::INTEGER AS diff_num_tokens
FROM sized a JOIN sized b USING (id)
WHERE a.side = 1 AND b.side = 2
