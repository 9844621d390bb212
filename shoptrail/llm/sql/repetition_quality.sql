-- The counts and the base rules; the coverage rules are tested against plain Python.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM placed WINDOW along AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY row_no
), copied AS (
    SELECT row_no, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT row_no, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(copied.n_dup_lines, 0) AS n_dup_lines, coalesce(covered.n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(covered.n_repeat_words, 0) > 50 * len(words) AS base_failed
FROM texts LEFT JOIN covered USING (row_no) LEFT JOIN copied USING (row_no)
