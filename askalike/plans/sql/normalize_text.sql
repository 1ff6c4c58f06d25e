-- uses: clean_sides
SELECT id, max(clean) FILTER (side = 1) AS clean1, max(clean) FILTER (side = 2) AS clean2
FROM clean_sides
WHERE source = 'labelled'
GROUP BY id
