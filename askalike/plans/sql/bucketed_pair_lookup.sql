-- uses: pair_lookup
SELECT * FROM pair_lookup
