"""Reference SQL (DuckDB dialect) for the image jobs that need no pixel
decoding."""

IMAGE_PAYLOAD_CHECK_SQL = """
SELECT image_id,
  CASE WHEN data IS NULL THEN 'missing'
       WHEN octet_length(data) <> height * width * channels THEN 'bad_length'
       ELSE 'ok' END AS status,
  CAST(octet_length(data) AS INTEGER) AS byte_length,
  CAST(height * width * channels AS INTEGER) AS expected_length,
  CASE WHEN data IS NOT NULL
        AND octet_length(data) = height * width * channels
       THEN sha256(data) END AS sha256
FROM image_samples
"""

IMAGE_DATASET_PREPARE_SQL = """
WITH v AS (SELECT * FROM image_samples WHERE label IS NOT NULL
             AND data IS NOT NULL AND height > 0 AND width > 0
             AND channels > 0
             AND octet_length(data) = height * width * channels),
r AS (SELECT *, row_number() OVER (ORDER BY image_id) AS rn,
             count(*) OVER () AS n FROM v),
c AS (SELECT *, round_even(n * 0.3, 0) AS nt FROM r)
SELECT image_id,
  CASE WHEN rn <= nt THEN 'test'
       WHEN rn <= nt + round_even((n - nt) * 0.2, 0) THEN 'valid'
       ELSE 'train' END AS split,
  label, height, width, channels
FROM c
"""
