-- 8×8 grid of disjoint tiles of every distinct decoded image, cut at i·H div 8 and j·W div 8.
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
), placed AS (
    SELECT image_id, h, w, c, o, hx,
           (8 * (o // c // w + 1) + h - 1) // h - 1 AS i, (8 * ((o // c) % w + 1) + w - 1) // w - 1 AS j
    FROM b JOIN meta USING (image_id)
)
SELECT image_id, i::INTEGER AS tile_row, j::INTEGER AS tile_col,
       (i * h // 8)::INTEGER AS y0, (j * w // 8)::INTEGER AS x0,
       ((i + 1) * h // 8 - i * h // 8)::INTEGER AS height, ((j + 1) * w // 8 - j * w // 8)::INTEGER AS width,
       c AS nChannels, unhex(string_agg(hx, '' ORDER BY o)) AS data
FROM placed GROUP BY image_id, i, j, h, w, c
