-- Per decoded image: byte count, sum of bytes, and sum of byte times (offset + 1).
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
)
SELECT m.image_id, (m.h::BIGINT * m.w * m.c) AS samples, coalesce(sum(s.v), 0)::BIGINT AS sum_v,
       coalesce(sum(s.v::BIGINT * (s.o + 1)), 0)::BIGINT AS sum_weighted
FROM meta AS m LEFT JOIN s USING (image_id)
GROUP BY m.image_id, m.h, m.w, m.c
