-- uses: sides, duplicate_arcs
WITH RECURSIVE reached(qid, here) AS (
    SELECT DISTINCT qid, qid FROM sides
    UNION
    SELECT qid, there FROM reached JOIN duplicate_arcs USING (here)
)
SELECT qid, min(here) AS group_id, count(*) AS group_size FROM reached GROUP BY qid
