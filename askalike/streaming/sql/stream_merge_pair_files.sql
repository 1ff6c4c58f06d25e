-- uses: merge_pair_files
SELECT * FROM merge_pair_files
