-- uses: main_texts
SELECT qid, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM main_texts
