-- Plain PGM texts that parse: P2, width ≥ 1, height ≥ 1, maxval 255, exactly width·height samples in 0..255.
WITH d AS (SELECT DISTINCT ON (path) path, text FROM pgm_texts WHERE text IS NOT NULL),
t AS (
    SELECT path, list_filter(regexp_split_to_array(regexp_replace(text, '#[^\n\r]*', '', 'g'),
                                                   '[ \t\n\r\x0B\f]+'), lambda x: x <> '') AS tok
    FROM d
), h AS (
    SELECT path, tok, len(tok) AS n,
           CASE WHEN regexp_full_match(tok[2], '[0-9]+') THEN TRY_CAST(tok[2] AS HUGEINT) END AS w,
           CASE WHEN regexp_full_match(tok[3], '[0-9]+') THEN TRY_CAST(tok[3] AS HUGEINT) END AS hh,
           CASE WHEN regexp_full_match(tok[4], '[0-9]+') THEN TRY_CAST(tok[4] AS HUGEINT) END AS mx
    FROM t WHERE len(tok) >= 4 AND tok[1] = 'P2'
), ok AS (
    SELECT * FROM h
    WHERE w >= 1 AND hh >= 1 AND mx = 255 AND n - 4 = w * hh
      AND list_bool_and(list_transform(tok[5:], lambda s: regexp_full_match(s, '[0-9]+')
                                                      AND coalesce(TRY_CAST(s AS INTEGER) <= 255, false)))
)
SELECT path, hh::INTEGER AS height, w::INTEGER AS width,
       unhex(array_to_string(list_transform(tok[5:], lambda s: printf('%02X', s::INTEGER)), '')) AS data
FROM ok
