-- Element-wise mean of all 10×10 grid patches (64×64 grey) of the supported bundle images.
WITH d AS (SELECT DISTINCT ON (image_id) image_id, header, raster FROM float_bundle),
k AS (
    SELECT image_id, raster.height AS h, raster.width AS w, header.color_space AS cs, raster."values" AS v
    FROM d
    WHERE raster IS NOT NULL AND header.color_space IN ('RGB', 'LUM')
      AND raster.width >= 64 AND raster.height >= 64
), p AS (
    SELECT image_id, h, w, cs, v, (w - 64) * i // 10 AS x0, (h - 64) * j // 10 AS y0
    FROM k, range(10) AS a(i), range(10) AS b(j)
), cells AS (
    SELECT r, cc,
           CASE WHEN cs = 'LUM' THEN v[(y0 + r) * w + x0 + cc + 1]
                ELSE 0.299 * v[((y0 + r) * w + x0 + cc) * 3 + 1] + 0.587 * v[((y0 + r) * w + x0 + cc) * 3 + 2]
                     + 0.114 * v[((y0 + r) * w + x0 + cc) * 3 + 3] END AS g
    FROM p, range(64) AS rr(r), range(64) AS ccc(cc)
)
SELECT r::INTEGER AS row, cc::INTEGER AS col, avg(g) AS value FROM cells GROUP BY r, cc
