-- uses: delivered_records
SELECT file_id, count(class) AS n_records,
    count(*) FILTER (class = 'good') AS n_good,
    count(*) FILTER (class = 'bad_width') AS n_bad_width,
    count(*) FILTER (class = 'bad_id') AS n_bad_id,
    count(*) FILTER (class = 'bad_label') AS n_bad_label,
    count(*) FILTER (class = 'good' AND (question1 IS NULL OR question2 IS NULL)) AS n_missing_text
FROM pair_files LEFT JOIN delivered_records USING (file_id)
GROUP BY file_id
