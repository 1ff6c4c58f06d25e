-- uses: stack_sides
SELECT DISTINCT qid, text FROM stack_sides
