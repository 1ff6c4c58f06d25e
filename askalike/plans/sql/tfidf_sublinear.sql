-- uses: side_weights
SELECT id, side, term, weight FROM side_weights WHERE source = 'labelled'
