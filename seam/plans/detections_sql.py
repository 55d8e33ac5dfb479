"""Reference SQL (DuckDB dialect) for the detector label and detection
jobs; the tests compare the Spark jobs with these statements."""

from seam.functions.garments import CLASS_NAMES

_NAMES = "[" + ", ".join(f"'{n}'" for n in CLASS_NAMES) + "]"

_VALID = """
WITH d AS (SELECT DISTINCT * FROM box_labels),
c AS (SELECT *, cx - w / 2 AS x1, cy - h / 2 AS y1, cx + w / 2 AS x2,
             cy + h / 2 AS y2 FROM d),
v AS (SELECT * FROM c WHERE class_id BETWEEN 0 AND 12
        AND cx BETWEEN 0 AND 1 AND cy BETWEEN 0 AND 1
        AND w BETWEEN 0 AND 1 AND h BETWEEN 0 AND 1 AND w > 0 AND h > 0
        AND x1 BETWEEN -1e-9 AND 1 + 1e-9 AND y1 BETWEEN -1e-9 AND 1 + 1e-9
        AND x2 BETWEEN -1e-9 AND 1 + 1e-9 AND y2 BETWEEN -1e-9 AND 1 + 1e-9)
"""

BOX_LABEL_INGEST_SQL = _VALID + """
SELECT image_id, folder, class_id, cx, cy, w, h, x1, y1, x2, y2,
       CAST(trunc(x1 * 640) AS INTEGER) AS px,
       CAST(trunc(y1 * 640) AS INTEGER) AS py,
       CAST(trunc(w * 640) AS INTEGER) AS pw,
       CAST(trunc(h * 640) AS INTEGER) AS ph
FROM v
"""

QUOTA_SAMPLE_SQL = _VALID + """,
r AS (SELECT *, row_number() OVER (PARTITION BY class_id
        ORDER BY image_id, cx, cy, w, h, folder) AS rn FROM v)
SELECT image_id, folder, count(*) AS taken FROM r
WHERE rn <= CASE WHEN class_id = 3 THEN 543 ELSE 1000 END
GROUP BY image_id, folder
"""

CLASS_INSTANCE_COUNTS_SQL = _VALID + f"""
SELECT folder, class_id, {_NAMES}[class_id + 1] AS class_name,
       count(*) AS instances, count(DISTINCT image_id) AS images
FROM v GROUP BY folder, class_id
"""

DETECTION_CLASS_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM garment_detections)
SELECT class_id, {_NAMES}[class_id + 1] AS class_name,
       count(*) AS detections, count(DISTINCT image_id) AS images,
       avg(score) AS mean_score,
       avg(CASE WHEN score > 0.8 THEN 1.0 ELSE 0.0 END) AS share_confident,
       count(*) FILTER (WHERE len(polygon) >= 3) AS with_polygon
FROM d GROUP BY class_id
"""

PRIMARY_DETECTION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM garment_detections WHERE score > 0.8),
c AS (SELECT image_id, det_idx, class_id, score,
        CASE WHEN class_id IN (6, 7, 8) THEN 'bottom' ELSE 'top' END AS slot,
        CAST(floor((trunc(x1) + trunc(x2)) / 2) AS INTEGER) AS centre_x,
        CAST(floor((trunc(y1) + trunc(y2)) / 2) AS INTEGER) AS centre_y
      FROM d),
e AS (SELECT *, abs(centre_x - 960) AS distance FROM c
      WHERE slot = 'top' OR centre_y > 600),
r AS (SELECT *, row_number() OVER (PARTITION BY image_id, slot
        ORDER BY distance, det_idx) AS rn FROM e)
SELECT image_id, slot, det_idx, class_id, {_NAMES}[class_id + 1] AS class_name,
       score, centre_x, centre_y, CAST(distance AS INTEGER) AS distance
FROM r WHERE rn = 1
"""
