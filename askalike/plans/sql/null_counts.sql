-- uses: remove_stopwords, pair_distances, side_tokens, word_vectors_unit
WITH finite AS (
    SELECT id FROM (SELECT id, side, unnest(words) AS word FROM side_tokens) SEMI JOIN word_vectors_unit USING (word)
    GROUP BY id
    HAVING count(DISTINCT side) = 2
), pairs AS (
    SELECT *, braycurtis_dis IS NOT NULL AND NOT list_has_any([stripped1, stripped2], ['', 'nan', 'null']) AS kept
    FROM question_pairs JOIN remove_stopwords USING (id) JOIN pair_distances USING (id)
), flaws AS (
    SELECT 'question1' AS column_name, true AS missing, kept FROM pairs WHERE question1 IS NULL
    UNION ALL SELECT 'question2', true, kept FROM pairs WHERE question2 IS NULL
    UNION ALL SELECT 'braycurtis_dis', true, kept FROM pairs WHERE braycurtis_dis IS NULL
    UNION ALL SELECT 'wmd', false, kept FROM pairs ANTI JOIN finite USING (id)
), names AS (
    SELECT unnest([
        'question1', 'question2', 'char_length_ratio', 'num_syn_words', 'wmd', 'lev_dist', 'q1_ave_token_length',
        'diff_ave_token_length', 'diff_num_tokens', 'cos_similarity', 'euclidean_dis', 'braycurtis_dis',
        'num_pos_diff', 'num_neg_diff']) AS column_name
)
SELECT column_name, count(*) FILTER (missing) AS n_missing, count(*) FILTER (NOT missing) AS n_infinite,
    count(*) FILTER (missing AND kept) AS n_missing_kept, count(*) FILTER (NOT missing AND kept) AS n_infinite_kept
FROM names LEFT JOIN flaws USING (column_name)
GROUP BY column_name
