-- Tiles put back together restore every distinct decoded image exactly.
SELECT DISTINCT ON (image_id) image_id, image.height AS height, image.width AS width,
       image.nChannels AS nChannels, image.data AS data
FROM image_frames
WHERE image IS NOT NULL AND image.mode IN (0, 16, 24) AND image.height >= 1 AND image.width >= 1
