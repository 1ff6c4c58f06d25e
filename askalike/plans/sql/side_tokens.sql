-- uses: stripped_sides
WITH both_forms AS (
    SELECT *, list_transform([clean, stripped], lambda text: flatten(list_transform(
        regexp_extract_all(text, '[^ ]+'),
        lambda w: if(lower(w) IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna'), [w[:3], w[4:]], [w])
    ))) AS forms
    FROM stripped_sides
    WHERE source = 'labelled'
)
SELECT id, side, clean, stripped, regexp_extract_all(stripped, '[^ ]+') AS words,
    forms[1] AS clean_tokens, forms[2] AS tokens
FROM both_forms
