-- uses: side_tokens, lexicon_load
WITH affirmed AS (
    SELECT id, side,
        unnest(list_filter(tokens, lambda token, i: tokens[if(i = 1, -1, i - 1)] NOT IN ('not', 'no'))) AS word
    FROM side_tokens
), counts AS (
    SELECT id,
        count(*) FILTER (side = 1 AND polarity = 'positive')::INTEGER AS q1_num_pos,
        count(*) FILTER (side = 2 AND polarity = 'positive')::INTEGER AS q2_num_pos,
        count(*) FILTER (side = 1 AND polarity = 'negative')::INTEGER AS q1_num_neg,
        count(*) FILTER (side = 2 AND polarity = 'negative')::INTEGER AS q2_num_neg
    FROM question_pairs LEFT JOIN (SELECT * FROM affirmed JOIN lexicon_load USING (word)) USING (id)
    GROUP BY id
)
SELECT *, abs(q1_num_pos - q2_num_pos) AS num_pos_diff, abs(q1_num_neg - q2_num_neg) AS num_neg_diff FROM counts
