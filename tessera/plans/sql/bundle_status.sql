-- First problem of each distinct bundle entry, or 'ok'.
WITH d AS (SELECT DISTINCT ON (image_id) image_id, header, raster FROM float_bundle)
SELECT image_id,
  CASE
    WHEN raster IS NULL THEN 'no_raster'
    WHEN NOT (coalesce(raster.height = header.height, false) AND coalesce(raster.width = header.width, false)
              AND coalesce(raster.nChannels = header.bands, false)) THEN 'shape_mismatch'
    WHEN NOT coalesce(len(raster."values") = raster.height::BIGINT * raster.width * raster.nChannels, false)
      THEN 'size_mismatch'
    WHEN coalesce(list_bool_or(list_transform(raster."values",
              lambda v: v IS NULL OR isnan(v) OR v < 0 OR v > 1)), false) THEN 'bad_value'
    WHEN NOT coalesce(header.color_space IN ('RGB', 'LUM'), false) THEN 'unsupported_color_space'
    ELSE 'ok'
  END AS status
FROM d
