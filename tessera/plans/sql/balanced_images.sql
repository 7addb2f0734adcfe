-- Each channel scaled from the image's mean to the unweighted mean over all images, cut at 1.
WITH d AS (
    SELECT DISTINCT ON (image_id) image_id, raster.height AS height, raster.width AS width,
           raster.nChannels AS "nChannels", raster."values" AS v
    FROM float_bundle
    WHERE raster IS NOT NULL AND raster.width > 1 AND raster.height > 1 AND raster.nChannels = 3
), k AS (
    SELECT * FROM d
    WHERE len(v) = height::BIGINT * width * 3
      AND list_bool_and(list_transform(v, lambda x: coalesce(NOT isnan(x) AND x >= 0 AND x <= 1, false)))
), m AS (
    SELECT *, [list_avg(list_filter(v, lambda x, i: i % 3 = 1)), list_avg(list_filter(v, lambda x, i: i % 3 = 2)),
               list_avg(list_filter(v, lambda x, i: i % 3 = 0))] AS own
    FROM k
), a AS (
    SELECT [avg(own[1]), avg(own[2]), avg(own[3])] AS goal FROM m
), f AS (
    SELECT m.*, [CASE WHEN own[1] = 0 THEN 1 ELSE goal[1] / own[1] END, CASE WHEN own[2] = 0 THEN 1 ELSE goal[2] / own[2] END,
                 CASE WHEN own[3] = 0 THEN 1 ELSE goal[3] / own[3] END] AS factor
    FROM m, a
)
SELECT image_id, height, width, "nChannels",
       list_transform(v, lambda x, i: least(1, x * factor[(i - 1) % 3 + 1])) AS "values"
FROM f
