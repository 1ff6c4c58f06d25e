-- uses: pair_profile
SELECT * FROM pair_profile
