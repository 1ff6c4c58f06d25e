-- uses: stack_sides
WITH found AS (
    SELECT id, side, regexp_replace(unnest(words), '''s$', '') AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_][\p{L}\p{N}_'']+') AS words FROM stack_sides)
), kept AS (
    SELECT * FROM found
    WHERE NOT regexp_full_match(word, '[0-9]+') AND word NOT IN (SELECT word FROM stop_words WHERE list_name = 'cloud')
)
SELECT *, if(word LIKE '%s' AND word NOT LIKE '%ss' AND word[:-2] IN (SELECT word FROM kept), word[:-2], word) AS term
FROM kept
