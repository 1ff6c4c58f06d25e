-- uses: request_sides
SELECT source, id, side, (coalesce(text, 'nan'))
    .regexp_replace('[^A-Za-z0-9*+/=-]', ' ', 'g')
    .regexp_replace('([0-9])k', '\1#', 'g').replace('#', '000')
    .regexp_replace('([0-9])/', '\1 divide ', 'g')
    .replace('/', ' ').replace('+', ' plus ').replace('-', ' minus ').replace('*', ' multiply ').replace('=', 'equal')
    .replace('or not', ' ')
    .replace('What should I do to', 'How can I').replace('How do I', 'How can I')
    .replace('How can you make', 'What can make')
    .replace('How do we', 'How do I').replace('How do you', 'How do I')
    .replace('Is it possible', 'Can we').replace('Why is', 'Why').replace('Which are', 'What are')
    .replace('What are the reasons', 'Why').replace('What are some tips', 'tips')
    .replace('What is the best way', 'best way')
    .replace('US', 'America').replace('us', 'America').replace('Chinese', 'China').replace('india', 'India')
    .regexp_replace(' +', ' ', 'g').trim() AS clean
FROM request_sides
