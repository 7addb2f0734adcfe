-- Current version of every landing file whose name matches '*.png' (case-sensitive).
SELECT path, arg_max(modification_time, modification_time) AS modification_time,
       arg_max(length, modification_time) AS length
FROM image_files
WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), '.*\.png')
GROUP BY path
