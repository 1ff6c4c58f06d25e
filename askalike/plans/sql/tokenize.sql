-- uses: main_texts
WITH found AS (
    SELECT qid, regexp_extract_all(text, replace(
        'PART(?:[-'']PART)*|[^\p{Z}\t-\r\x{85}]', 'PART', '(?:[0-9](?:[.,:][0-9])+|[\p{L}\p{M}\p{N}_])+')) AS words
    FROM main_texts
), split AS (
    SELECT qid, flatten(list_transform(words, lambda w: CASE
        WHEN lower(w) IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna') THEN [w[:3], w[4:]]
        WHEN length(w) > 3 AND lower(w[-3:]) IN ('n''t', '''re', '''ve', '''ll') THEN [w[:-4], w[-3:]]
        WHEN length(w) > 2 AND lower(w[-2:]) IN ('''s', '''m', '''d') THEN [w[:-3], w[-2:]]
        ELSE [w] END)) AS tokens
    FROM found
)
SELECT qid, tokens, list_filter(tokens, lambda token: token != '?') AS kept_tokens FROM split
