-- 3×3 per-channel median of every distinct decoded image; indices clamp at the border.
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
), nb AS (
    SELECT s.image_id, s.h, s.w, s.c, s.o,
           (least(greatest(s.o // s.c // s.w + dy, 0), s.h - 1) * s.w
            + least(greatest((s.o // s.c) % s.w + dx, 0), s.w - 1)) * s.c + s.o % s.c AS src
    FROM s CROSS JOIN range(-1, 2) AS a(dy) CROSS JOIN range(-1, 2) AS bb(dx)
), win AS (
    SELECT nb.image_id, nb.h, nb.w, nb.c, nb.o, n.v
    FROM nb JOIN s AS n ON n.image_id = nb.image_id AND n.o = nb.src
), m AS (
    SELECT image_id, h, w, c, o, quantile_disc(v, 0.5) AS v FROM win GROUP BY image_id, h, w, c, o
)
SELECT image_id, h AS height, w AS width, c AS nChannels,
       unhex(string_agg(printf('%02X', v), '' ORDER BY o)) AS data
FROM m GROUP BY image_id, h, w, c
