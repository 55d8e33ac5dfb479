"""Reference SQL (DuckDB dialect) for the camera jobs; DuckDB's native
ASOF JOIN serves as the reference for the bucketed Spark as-of join."""

BODY_REGIONS_SQL = """
WITH fr AS (SELECT * FROM (SELECT *, row_number() OVER (
              PARTITION BY camera, seq) AS rn FROM camera_frames) WHERE rn = 1),
f AS (SELECT camera, seq, width AS W, height AS H, unnest(faces) AS f,
             unnest(range(len(faces))) AS face_idx FROM fr)
SELECT camera, seq, CAST(face_idx AS INTEGER) AS face_idx,
  greatest(f.x1 - 10, 0) AS fx1, greatest(f.y1 - 10, 0) AS fy1,
  least(f.x2 + 10, W) AS fx2, least(f.y2 + 10, H) AS fy2,
  greatest(f.x1 - CAST(trunc(1.5 * (f.x2 - f.x1)) AS INTEGER), 0) AS bx1,
  f.y2 AS by1,
  least(f.x2 + CAST(trunc(1.5 * (f.x2 - f.x1)) AS INTEGER), W) AS bx2,
  least(f.y2 + 4 * (f.y2 - f.y1), H) AS by2,
  least(f.y2 + 4 * (f.y2 - f.y1), H) - f.y2 >= 200 AS scored
FROM f
"""

FRAME_TRACK_ASOF_SQL = """
WITH fr AS (SELECT * FROM (SELECT *, row_number() OVER (
              PARTITION BY camera, seq) AS rn FROM camera_frames) WHERE rn = 1),
ms AS (SELECT * FROM (SELECT *, row_number() OVER (
              PARTITION BY camera, seq) AS rn FROM track_messages) WHERE rn = 1),
best AS (
  SELECT fr.camera, fr.seq AS frame_seq, fr.ts AS frame_ts,
         max((epoch_us(ms.ts), ms.seq)) AS k
  FROM fr JOIN ms ON ms.camera = fr.camera AND ms.ts <= fr.ts
  GROUP BY fr.camera, fr.seq, fr.ts)
SELECT b.camera, b.frame_seq, b.frame_ts, ms.seq AS message_seq,
       ms.ts AS message_ts, CAST(len(ms.tracks) AS INTEGER) AS n_tracks,
       list_transform(ms.tracks, lambda t: t.id) AS track_ids
FROM best b JOIN ms ON ms.camera = b.camera AND ms.seq = b.k[2]
"""
