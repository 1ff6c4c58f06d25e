-- uses: clean_sides
WITH words AS (
    SELECT source, id, side, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(lower(clean), '[^ ]+') AS found FROM clean_sides)
), flagged AS (
    SELECT *, word IN (SELECT word FROM stop_words WHERE list_name = 'basic') AS is_stop FROM words
), runs AS (
    SELECT *, place - max(if(is_stop, 0, place)) OVER (PARTITION BY source, id, side ORDER BY place) AS place_in_run
    FROM flagged
), kept AS (
    SELECT * FROM runs
    QUALIFY row_number() OVER (PARTITION BY source, id, side, word ORDER BY place)
        > sum(place_in_run % 2) OVER (PARTITION BY source, id, side, word)
)
SELECT source, id, side, clean, coalesce(string_agg(word, ' ' ORDER BY place), '') AS stripped
FROM clean_sides LEFT JOIN kept USING (source, id, side)
GROUP BY source, id, side, clean
