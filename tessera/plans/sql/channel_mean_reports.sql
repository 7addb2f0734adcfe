-- Each valid RGB entry's mean colour as report text, six decimals, decimal comma.
WITH d AS (
    SELECT DISTINCT ON (image_id) image_id, raster FROM float_bundle
    WHERE raster IS NOT NULL AND raster.width > 1 AND raster.height > 1 AND raster.nChannels = 3
)
SELECT image_id,
       replace(printf('Average pixel value: %.6f %.6f %.6f',
                      list_avg(list_filter(raster."values", lambda x, i: i % 3 = 1)),
                      list_avg(list_filter(raster."values", lambda x, i: i % 3 = 2)),
                      list_avg(list_filter(raster."values", lambda x, i: i % 3 = 0))), '.', ',') AS value
FROM d
