-- uses: tfidf_plain
SELECT qid, row_number() OVER (PARTITION BY qid ORDER BY round(weight, 9) DESC, term)::INTEGER AS rank, term, weight
FROM tfidf_plain
QUALIFY rank <= 3
