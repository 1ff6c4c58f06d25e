-- uses: delivered_records
SELECT file_id, id, qid1, qid2, question1, question2, is_duplicate FROM delivered_records WHERE class = 'good'
