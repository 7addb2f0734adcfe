-- First five distinct lines of the shared archive file, by line number.
SELECT line_no, value
FROM (SELECT DISTINCT line_no, value FROM text_lines WHERE path = '/corpus/shared/archive_dump.txt')
ORDER BY line_no LIMIT 5
