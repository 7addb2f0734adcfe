-- Equal-weight mean of per-image channel means within each header source.
WITH d AS (
    SELECT DISTINCT ON (image_id) image_id, header.source AS source, raster FROM float_bundle
    WHERE raster IS NOT NULL AND raster.width > 1 AND raster.height > 1 AND raster.nChannels = 3
), m AS (
    SELECT source,
           list_avg(list_filter(raster."values", lambda x, i: i % 3 = 1)) AS r,
           list_avg(list_filter(raster."values", lambda x, i: i % 3 = 2)) AS g,
           list_avg(list_filter(raster."values", lambda x, i: i % 3 = 0)) AS b
    FROM d
)
SELECT source, avg(r) AS r, avg(g) AS g, avg(b) AS b, count(*)::BIGINT AS images FROM m GROUP BY source
