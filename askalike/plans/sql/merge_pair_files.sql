-- uses: delivered_records
WITH winners AS (
    SELECT id, qid1, qid2, question1, question2, is_duplicate, file_id
    FROM delivered_records
    WHERE class = 'good'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, place DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT id, qid1, qid2, question1, question2, is_duplicate, NULL FROM question_pairs ANTI JOIN winners USING (id)
