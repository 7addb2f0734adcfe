-- Token counts over distinct (path, line_no) lines; tokens split on space, tab, LF, CR, FF.
WITH lines AS (
    SELECT DISTINCT ON (path, line_no) path, line_no, value FROM text_lines
)
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM lines WHERE value IS NOT NULL)
GROUP BY word
