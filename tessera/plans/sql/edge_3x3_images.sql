-- Edge map: 255 where the clamped 3×3 Sobel gx² + gy² < 50², else 0.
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
), taps AS (
    SELECT dy, dx, [-1, 0, 1][dx + 2] * [1, 2, 1][dy + 2] AS tx, [1, 2, 1][dx + 2] * [-1, 0, 1][dy + 2] AS ty
    FROM range(-1, 2) AS a(dy), range(-1, 2) AS bb(dx)
), src AS (
    SELECT g.image_id, g.h, g.w, g.p, t.tx, t.ty,
           CASE WHEN g.h = 1 THEN 0 WHEN abs(g.p // g.w + t.dy) % (2 * g.h - 2) < g.h
                THEN abs(g.p // g.w + t.dy) % (2 * g.h - 2)
                ELSE 2 * g.h - 2 - abs(g.p // g.w + t.dy) % (2 * g.h - 2) END AS sy,
           CASE WHEN g.w = 1 THEN 0 WHEN abs(g.p % g.w + t.dx) % (2 * g.w - 2) < g.w
                THEN abs(g.p % g.w + t.dx) % (2 * g.w - 2)
                ELSE 2 * g.w - 2 - abs(g.p % g.w + t.dx) % (2 * g.w - 2) END AS sx
    FROM px AS g, taps AS t
), grad AS (
    SELECT s.image_id, s.h, s.w, s.p,
           least(greatest(sum(s.tx * v.g), 0), 255) AS gx, least(greatest(sum(s.ty * v.g), 0), 255) AS gy
    FROM src AS s JOIN px AS v ON v.image_id = s.image_id AND v.p = s.sy * s.w + s.sx
    GROUP BY s.image_id, s.h, s.w, s.p
)
SELECT image_id, h AS height, w AS width,
       unhex(string_agg(CASE WHEN gx * gx + gy * gy < 2500 THEN 'FF' ELSE '00' END, '' ORDER BY p)) AS edges
FROM grad GROUP BY image_id, h, w
