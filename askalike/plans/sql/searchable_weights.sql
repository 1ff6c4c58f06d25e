-- uses: main_texts, tfidf_plain
SELECT qid, term, weight FROM tfidf_plain JOIN main_texts USING (qid) WHERE has_text
