-- Distinct images per pixel mode, with their size range.
WITH d AS (SELECT DISTINCT ON (image_id) image_id, image FROM image_frames)
SELECT image.mode AS mode, count(*)::BIGINT AS images,
       min(image.height) AS min_height, max(image.height) AS max_height,
       min(image.width) AS min_width, max(image.width) AS max_width
FROM d GROUP BY image.mode
