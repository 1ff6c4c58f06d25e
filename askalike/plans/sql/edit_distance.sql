-- uses: remove_stopwords
SELECT id, levenshtein(stripped1, stripped2)::INTEGER AS lev_dist FROM remove_stopwords
