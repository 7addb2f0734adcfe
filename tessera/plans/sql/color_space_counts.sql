-- Distinct entries per header colour space and whether it is supported.
SELECT header.color_space AS color_space, count(DISTINCT image_id)::BIGINT AS images,
       coalesce(header.color_space IN ('RGB', 'LUM'), false) AS kept
FROM float_bundle GROUP BY header.color_space
