-- Keys of bundle entries fit for colour averaging.
SELECT DISTINCT image_id FROM float_bundle
WHERE raster IS NOT NULL AND raster.width > 1 AND raster.height > 1 AND raster.nChannels = 3
