-- include: line_stages
SELECT lower(trim(language)) AS language, CAST(count(DISTINCT trim(language)) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(CAST(minutes AS DECIMAL(20, 6))) AS DOUBLE) AS minutes,
       CAST(sum(CAST(charge AS DECIMAL(20, 6))) AS DOUBLE) AS cost
FROM clean
WHERE lower(trim(language)) NOT IN (
    'spanish', 'mandarin', 'cantonese', 'vietnamese', 'korean', 'arabic', 'russian', 'portuguese', 'french',
    'haitian creole', 'polish', 'bengali', 'japanese', 'italian', 'urdu', 'hindi', 'tagalog', 'farsi', 'persian',
    'albanian', 'somali', 'swahili', 'amharic', 'tigrinya', 'oromo', 'yoruba', 'burmese', 'nepali', 'thai', 'khmer',
    'cambodian', 'laotian', 'lao', 'indonesian', 'malay', 'filipino', 'cebuano', 'ilocano', 'hmong', 'punjabi',
    'gujarati', 'tamil', 'telugu', 'malayalam', 'kannada', 'marathi', 'turkish', 'greek', 'german', 'dutch', 'hebrew',
    'romanian', 'ukrainian', 'serbian', 'croatian', 'bosnian', 'macedonian', 'bulgarian', 'czech', 'slovak',
    'hungarian', 'lithuanian', 'latvian', 'estonian', 'finnish', 'swedish', 'norwegian', 'danish', 'icelandic', 'asl',
    'american sign language', 'sign language', 'dari', 'pashto', 'kurdish', 'armenian', 'georgian', 'azerbaijani',
    'uzbek', 'kazakh', 'mongolian')
GROUP BY 1
