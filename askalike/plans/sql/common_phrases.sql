-- uses: cloud_words
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS a, count(*) OVER () AS total FROM cloud_words
), neighbours AS (
    SELECT term || ' ' || lead(term) OVER text AS phrase, a, lead(a) OVER text AS b, total
    FROM counted
    WINDOW text AS (PARTITION BY id, side ORDER BY place)
), likelihoods AS (
    SELECT phrase, n, list_transform([[n, a], [b - n, total - a], [b, total]], lambda x:
        x[1] * ln(greatest(x[1] / x[2], 1e-10)) + (x[2] - x[1]) * ln(greatest(1 - x[1] / x[2], 1e-10))) AS l
    FROM (SELECT phrase, a, b, total, count(*) AS n FROM neighbours WHERE a < total AND b < total GROUP BY ALL)
)
SELECT phrase, n, 2 * (l[1] + l[2] - l[3]) AS score FROM likelihoods WHERE score > 30
