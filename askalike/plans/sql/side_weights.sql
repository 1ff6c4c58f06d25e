-- uses: stripped_sides, tfidf_vocabulary
WITH raw AS (
    SELECT source, id, side, term, (1 + ln(count(*))) * idf AS raw
    FROM (SELECT *, unnest(string_split(stripped, ' ')) AS term FROM stripped_sides) JOIN tfidf_vocabulary USING (term)
    GROUP BY source, id, side, term, idf
)
SELECT source, id, side, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY source, id, side)) AS weight FROM raw
