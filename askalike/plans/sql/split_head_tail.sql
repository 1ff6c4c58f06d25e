SELECT id, row_number() OVER (ORDER BY id) AS row_no,
    if(row_number() OVER (ORDER BY id) <= count(*) OVER () * 9 // 10, 'train', 'test') AS split
FROM question_pairs
