WITH texts AS (
    SELECT path, regexp_replace(try(decode(content)), '\r\n?', chr(10), 'g') AS text FROM small_files
    WHERE ends_with(path, '.txt') AND string_split(path, '/')[-1][1] NOT IN ('_', '.') AND octet_length(content) > 0
),
lines AS (SELECT path, unnest(string_split(if(ends_with(text, chr(10)), text[:-2], text), chr(10))) AS line FROM texts)
SELECT word, count(*) AS occurrences, count(DISTINCT path) AS files
FROM (SELECT path, unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM lines WHERE NOT regexp_full_match(line, ' +'))
GROUP BY word
