-- Occurrences of each token per file, files that hold it, and count · ln(all files / files).
WITH lines AS (
    SELECT DISTINCT ON (path, line_no) path, line_no, value FROM text_lines
), counts AS (
    SELECT word, path, count(*)::BIGINT AS count
    FROM (SELECT path, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM lines WHERE value IS NOT NULL)
    GROUP BY word, path
), spread AS (
    SELECT word, count(*)::BIGINT AS files FROM counts GROUP BY word
)
SELECT word, path, count, files,
       count * ln((SELECT count(DISTINCT path) FROM text_lines)::DOUBLE / files) AS weight
FROM counts JOIN spread USING (word)
