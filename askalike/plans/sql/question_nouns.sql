-- uses: pos_tags
SELECT qid, list(token ORDER BY token_no) AS nouns FROM pos_tags WHERE tag IN ('NN', 'NNS', 'NNP', 'NNPS') GROUP BY qid
