-- uses: normalize_text_corrected
WITH listed AS (
    SELECT *, (SELECT coalesce(list(word), []) FROM stop_words WHERE list_name = 'basic') AS stops
    FROM normalize_text_corrected
), stripped AS (
    SELECT id, list_transform([clean1, clean2], lambda text: coalesce(array_to_string(
        list_filter(regexp_extract_all(lower(text), '[^ ]+'), lambda w: NOT list_contains(stops, w)),
        ' '), '')) AS texts
    FROM listed
)
SELECT id, texts[1] AS stripped1, texts[2] AS stripped2 FROM stripped
