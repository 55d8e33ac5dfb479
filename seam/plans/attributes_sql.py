"""Reference SQL (DuckDB dialect) for the attribute-result jobs."""

from seam.plans.recommend_sql import REQUEST_PROFILES_SQL

_GATHER = """
e AS (SELECT request_id, slot, ts, attribute, value, min(seq) AS seq
      FROM attribute_events GROUP BY request_id, slot, ts, attribute, value),
c AS (SELECT request_id, slot, ts, seq,
  last_value(CASE WHEN attribute = 'style' THEN value END IGNORE NULLS)
    OVER w AS style,
  last_value(CASE WHEN attribute = 'texture' THEN value END IGNORE NULLS)
    OVER w AS texture,
  last_value(CASE WHEN attribute = 'detail' THEN value END IGNORE NULLS)
    OVER w AS detail
  FROM e WINDOW w AS (PARTITION BY request_id, slot ORDER BY ts, seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
g AS (SELECT request_id, slot, ts AS completed_at, style, texture, detail
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id, slot
          ORDER BY ts, seq) AS rn
        FROM c WHERE style <> '' AND texture <> '' AND detail <> '')
  WHERE rn = 1)"""

ATTRIBUTE_GATHER_STREAM_SQL = f"WITH {_GATHER} SELECT * FROM g"

DAILY_EVENT_LOG_SQL = """
WITH f AS (SELECT request_id, slot, ts, attribute, value, min(seq) AS seq
           FROM attribute_events GROUP BY request_id, slot, ts, attribute,
           value)
SELECT seq, request_id, slot, ts, attribute, value,
  strftime(CAST(ts AS TIMESTAMP) + INTERVAL 9 HOUR, '%Y-%m-%d %H:%M:%S')
    AS local_time,
  CAST(CAST(ts AS TIMESTAMP) + INTERVAL 9 HOUR AS DATE) AS local_day
FROM f
"""

ATTRIBUTE_COMPLETION_LATENCY_SQL = f"""
WITH {_GATHER},
reqs AS (SELECT request_id, any_value(requested_at) AS requested_at
         FROM outfit_requests GROUP BY request_id),
prof AS ({REQUEST_PROFILES_SQL}),
s AS (SELECT p.request_id, p.slot, r.requested_at, g.completed_at
      FROM prof p JOIN reqs r USING (request_id)
      LEFT JOIN g USING (request_id, slot))
SELECT CAST(CAST(requested_at AS TIMESTAMP) AS DATE) AS day,
  count(*) AS slots, count(completed_at) AS completed,
  count(completed_at) / count(*) AS share,
  quantile_cont(epoch_us(completed_at) - epoch_us(requested_at), 0.5) / 1e6
    AS median_latency
FROM s GROUP BY 1
"""
