-- uses: sides
SELECT id, side, qid, coalesce(text, 'OK') AS text, sides.text IS NULL AS was_missing FROM sides
