-- The collection's equal-weight mean colour as the one report line (key 1).
WITH d AS (
    SELECT DISTINCT ON (image_id) image_id, raster FROM float_bundle
    WHERE raster IS NOT NULL AND raster.width > 1 AND raster.height > 1 AND raster.nChannels = 3
), m AS (
    SELECT list_avg(list_filter(raster."values", lambda x, i: i % 3 = 1)) AS r,
           list_avg(list_filter(raster."values", lambda x, i: i % 3 = 2)) AS g,
           list_avg(list_filter(raster."values", lambda x, i: i % 3 = 0)) AS b
    FROM d
)
SELECT 1 AS key, printf('Average pixel value: %.6f %.6f %.6f', avg(r), avg(g), avg(b)) AS value
FROM m HAVING count(*) > 0
