-- uses: side_tokens, synonym_expansion
SELECT id, len(list_intersect(clean_tokens, expanded))::INTEGER AS num_syn_words
FROM side_tokens JOIN synonym_expansion USING (id)
WHERE side = 2
