SELECT word, count(*) AS occurrences
FROM (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM text_lines WHERE NOT regexp_full_match(line, ' +'))
GROUP BY word
