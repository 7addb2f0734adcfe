-- One row per token occurrence of the distinct lines, with its 0-based position in the line.
WITH lines AS (
    SELECT DISTINCT ON (path, line_no) path, line_no,
           regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks
    FROM text_lines WHERE value IS NOT NULL
)
SELECT path, line_no, (unnest(range(len(toks))))::INTEGER AS position, unnest(toks) AS token
FROM lines WHERE len(toks) > 0
