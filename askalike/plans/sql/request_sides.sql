-- uses: sides
-- The texts of the labelled and of the incoming pairs, which go through the same steps.
SELECT 'labelled' AS source, id, side, text FROM sides
UNION ALL SELECT DISTINCT 'incoming', test_id, 1, question1 FROM incoming_pairs
UNION ALL SELECT DISTINCT 'incoming', test_id, 2, question2 FROM incoming_pairs
