-- uses: sides
WITH cleaned AS (
    SELECT id, side, (coalesce(text, ''))
        .regexp_replace('([Ww]hat|[Ww]ho)''s', '\1 is ', 'g')
        .replace('''s', ' ').replace('''ve', ' have ').replace('can''t', 'cannot ').replace('n''t', ' not ')
        .replace('''re', ' are ').replace('''d', ' would ').replace('''ll', ' will ').replace('''m', ' am ')
        .replace('_', '#').regexp_replace('\be(-| - )mail\b', 'email', 'g')
        .regexp_replace('[^A-Za-z0-9*+/=-]', ' ', 'g')
        .regexp_replace('([0-9])k\b', '\1#', 'g').replace('#', '000')
        .regexp_replace('([0-9])/', '\1 divide ', 'g')
        .replace('/', ' ').replace('+', ' plus ').replace('-', ' minus ').replace('*', ' multiply ')
        .replace('=', ' equal ')
        .regexp_replace('\bor not\b', ' ', 'g')
        .regexp_replace('\bWhat should I do to\b', 'How can I', 'g')
        .regexp_replace('\bHow do I\b', 'How can I', 'g')
        .regexp_replace('\bHow can you make\b', 'What can make', 'g')
        .regexp_replace('\bHow do (we|you)\b', 'How do I', 'g')
        .regexp_replace('\bIs it possible\b', 'Can we', 'g')
        .regexp_replace('\bWhy is\b', 'Why', 'g')
        .regexp_replace('\bWhich are\b', 'What are', 'g')
        .regexp_replace('\bWhat are the reasons\b', 'Why', 'g')
        .regexp_replace('\bWhat are some tips\b', 'tips', 'g')
        .regexp_replace('\bWhat is the best way\b', 'best way', 'g')
        .regexp_replace('\b(US|USA|usa)\b', 'America', 'g')
        .regexp_replace('\bChinese\b', 'China', 'g')
        .regexp_replace('\bindia\b', 'India', 'g')
        .regexp_replace(' +', ' ', 'g').trim() AS clean
    FROM sides
)
SELECT id, max(clean) FILTER (side = 1) AS clean1, max(clean) FILTER (side = 2) AS clean2 FROM cleaned GROUP BY id
