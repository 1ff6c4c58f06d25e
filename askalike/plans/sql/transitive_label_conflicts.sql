-- uses: duplicate_groups, duplicate_arcs
WITH RECURSIVE conflicts AS (
    SELECT id, qid1, qid2, a.group_id, a.group_size
    FROM question_pairs JOIN duplicate_groups a ON a.qid = qid1 JOIN duplicate_groups b ON b.qid = qid2
    WHERE is_duplicate = 0 AND a.group_id = b.group_id
), walks(start, here, hops, longest) AS (
    SELECT DISTINCT qid1, qid1, 0, group_size FROM conflicts
    UNION
    SELECT start, there, hops + 1, longest FROM walks JOIN duplicate_arcs USING (here) WHERE hops < longest
)
SELECT id, qid1, qid2, group_id, min(hops) AS hops
FROM conflicts JOIN walks ON start = qid1 AND here = qid2
GROUP BY ALL
