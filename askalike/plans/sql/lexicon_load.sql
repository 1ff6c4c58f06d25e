WITH decoded AS (
    SELECT polarity, trim(array_to_string(list_transform(
        regexp_extract_all(hex(line_bytes), '..'), lambda byte: chr(('0x' || byte)::INTEGER)), ''), E' \t\r') AS word
    FROM lexicon_lines
)
SELECT DISTINCT word, polarity FROM decoded WHERE word != '' AND NOT starts_with(word, ';')
