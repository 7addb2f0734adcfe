-- The 100 most frequent tokens, ties by byte order of the token.
WITH lines AS (
    SELECT DISTINCT ON (path, line_no) path, line_no, value FROM text_lines
), counts AS (
    SELECT word, count(*)::BIGINT AS count
    FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM lines WHERE value IS NOT NULL)
    GROUP BY word
)
SELECT (row_number() OVER (ORDER BY count DESC, word ASC))::INTEGER AS rank, word, count
FROM counts ORDER BY count DESC, word ASC LIMIT 100
