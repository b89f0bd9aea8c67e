-- An expression over the column provincia, in which all punctuation but apostrophes ends a word.
array_to_string([
    CASE WHEN place = 1 OR (regexp_matches(provincia[place - 1], '[[:space:][:punct:]\p{Z}\p{P}]')
                            AND provincia[place - 1] NOT IN ('''', '’'))
         THEN upper(provincia[place]) ELSE lower(provincia[place]) END
    FOR place IN range(1, length(provincia) + 2)], '')
