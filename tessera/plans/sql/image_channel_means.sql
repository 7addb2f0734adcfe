-- Mean of the 1st, 2nd and 3rd interleaved value of every valid RGB entry.
WITH d AS (
    SELECT DISTINCT ON (image_id) image_id, header, raster FROM float_bundle
    WHERE raster IS NOT NULL AND raster.width > 1 AND raster.height > 1 AND raster.nChannels = 3
)
SELECT image_id,
       list_avg(list_filter(raster."values", lambda x, i: i % 3 = 1)) AS r,
       list_avg(list_filter(raster."values", lambda x, i: i % 3 = 2)) AS g,
       list_avg(list_filter(raster."values", lambda x, i: i % 3 = 0)) AS b
FROM d
