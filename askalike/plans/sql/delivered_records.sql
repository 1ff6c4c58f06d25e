WITH lines AS (
    SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) AS place
    FROM (SELECT file_id, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\n])*(?:\n|$)') AS found FROM pair_files)
), records AS (
    SELECT file_id, place, regexp_replace(line, '\r?\n$', '') AS record FROM lines WHERE place > 1
), fields AS (
    SELECT file_id, place, list_transform(
        regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS f
    FROM records
    WHERE record != ''
), typed AS (
    SELECT *,
        list_transform(f, lambda x: if(regexp_full_match(x, '-?[0-9]+'), try_cast(x AS BIGINT), NULL)) AS numbers,
        list_transform(f, lambda x: if(x IN (
            '', 'n/a', 'N/A', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'null', 'NULL', 'None', 'nan', 'NaN',
            '-nan', '-NaN', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, x)) AS texts
    FROM fields
)
SELECT file_id, place, numbers[1] AS id, numbers[2] AS qid1, numbers[3] AS qid2,
    texts[4] AS question1, texts[5] AS question2, try_cast(f[6] AS INTEGER) AS is_duplicate,
    CASE WHEN len(f) != 6 THEN 'bad_width'
         WHEN numbers[1] IS NULL OR numbers[2] IS NULL OR numbers[3] IS NULL THEN 'bad_id'
         WHEN f[6] NOT IN ('0', '1') THEN 'bad_label'
         ELSE 'good' END AS class
FROM typed
