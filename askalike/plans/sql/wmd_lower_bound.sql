-- uses: side_tokens, word_vectors_unit
WITH masses AS (
    SELECT id, side, word, count(*) / sum(count(*)) OVER (PARTITION BY id, side) AS mass
    FROM (SELECT id, side, unnest(words) AS word FROM side_tokens) SEMI JOIN word_vectors_unit USING (word)
    GROUP BY id, side, word
), nearest AS (
    SELECT a.id, a.side, a.mass * min(list_distance(u.unit_vector, v.unit_vector)) AS cost
    FROM masses a
    JOIN masses b ON a.id = b.id AND a.side != b.side
    JOIN word_vectors_unit u ON u.word = a.word
    JOIN word_vectors_unit v ON v.word = b.word
    GROUP BY a.id, a.side, a.word, a.mass
), costs AS (
    SELECT id,
        coalesce(sum(cost) FILTER (side = 1), 'Infinity'::DOUBLE) AS left_cost,
        coalesce(sum(cost) FILTER (side = 2), 'Infinity'::DOUBLE) AS right_cost
    FROM question_pairs LEFT JOIN nearest USING (id)
    GROUP BY id
)
SELECT *, greatest(left_cost, right_cost) AS lower_bound FROM costs
