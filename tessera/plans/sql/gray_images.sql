-- 8-bit grey of every distinct decoded image: (1868·B + 9617·G + 4899·R + 8192) >> 14, grey as is.
WITH d AS (
    SELECT DISTINCT ON (image_id) image_id, image.height AS h, image.width AS w, image.nChannels AS c,
           image.data AS data
    FROM image_frames
    WHERE image IS NOT NULL AND image.mode IN (0, 16, 24) AND image.height >= 1 AND image.width >= 1
), meta AS (
    SELECT image_id, h, w, c FROM d
), b AS (
    SELECT image_id, unnest(range(octet_length(data))) AS o, unnest(regexp_extract_all(hex(data), '..')) AS hx
    FROM d
), s AS (
    SELECT image_id, h, w, c, o, ('0x' || hx)::INTEGER AS v FROM b JOIN meta USING (image_id)
), px AS (
    SELECT image_id, h, w, o // c AS p,
           CASE WHEN c = 1 THEN max(v)
                ELSE (1868 * max(v) FILTER (WHERE o % c = 0) + 9617 * max(v) FILTER (WHERE o % c = 1)
                      + 4899 * max(v) FILTER (WHERE o % c = 2) + 8192) >> 14 END AS g
    FROM s GROUP BY image_id, h, w, c, o // c
)
SELECT image_id, h AS height, w AS width, unhex(string_agg(printf('%02X', g), '' ORDER BY p)) AS gray
FROM px GROUP BY image_id, h, w
