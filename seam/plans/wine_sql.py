"""Reference SQL (DuckDB dialect) for the wine profiling jobs, written the
direct way with holistic aggregates; the tests compare the Spark jobs with
these statements over the same parquet tables."""

from seam.sources.tables import WINE_MEASURES

_ALL = [*WINE_MEASURES, "quality"]


def _long(cols) -> str:
    return " UNION ALL ".join(
        f"SELECT row_id, segment, quality, '{c}' AS measure, "
        f"CAST({c} AS DOUBLE) AS value FROM wine_samples" for c in cols)


WINE_DESCRIBE_SQL = f"""
WITH long AS ({_long(_ALL)})
SELECT segment, measure, count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM long GROUP BY segment, measure
"""

WINE_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT segment, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL"
    + ("" if c == "segment" else f" OR isnan({c})") + ") AS missing, "
    + ("0" if c == "segment" else f"count(*) FILTER (WHERE {c} < 0)")
    + " AS negative FROM wine_samples GROUP BY segment"
    for c in ["row_id", "segment", "quality", *WINE_MEASURES])

_FENCES = f"""
long AS ({_long(WINE_MEASURES)}),
q AS (SELECT segment, measure, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.75) AS q3
      FROM long WHERE value IS NOT NULL GROUP BY segment, measure),
f AS (SELECT segment, measure, q1 - 1.5 * (q3 - q1) AS lo,
             q3 + 1.5 * (q3 - q1) AS hi FROM q)"""

WINE_OUTLIER_FILTER_SQL = f"""
WITH {_FENCES},
bad AS (SELECT DISTINCT l.row_id FROM long l JOIN f USING (segment, measure)
        WHERE l.value < f.lo OR l.value > f.hi)
SELECT * FROM wine_samples WHERE row_id NOT IN (SELECT row_id FROM bad)
"""

WINE_MEDIAN_DEVIATION_SQL = f"""
WITH long AS ({_long(WINE_MEASURES)}),
m AS (SELECT segment, measure, quantile_cont(value, 0.5) AS median
      FROM long WHERE value IS NOT NULL GROUP BY segment, measure)
SELECT row_id, measure, value, median, abs(value - median) AS deviation
FROM long JOIN m USING (segment, measure) WHERE value IS NOT NULL
"""

_COLS = sorted(_ALL)
WINE_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT segment, '{a}' AS col_a, '{b}' AS col_b, "
    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
    f" >= 2 AND var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND "
    f"var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
    f"THEN corr({a}, {b}) END AS r FROM wine_samples GROUP BY segment"
    for i, a in enumerate(_COLS) for b in _COLS[i + 1:])

WINE_SPEARMAN_SQL = f"""
WITH long AS ({_long(WINE_MEASURES)}),
v AS (SELECT * FROM long WHERE value IS NOT NULL),
r AS (SELECT segment, measure,
        rank() OVER (PARTITION BY segment, measure ORDER BY value)
        + (count(*) OVER (PARTITION BY segment, measure, value) - 1) / 2.0
          AS rv,
        rank() OVER (PARTITION BY segment, measure ORDER BY quality)
        + (count(*) OVER (PARTITION BY segment, measure, quality) - 1) / 2.0
          AS rq
      FROM v),
c AS (SELECT segment, measure, count(*) AS n,
        CASE WHEN var_pop(rv) > 0 AND var_pop(rq) > 0 THEN corr(rv, rq) END
          AS rho
      FROM r GROUP BY segment, measure)
SELECT segment, measure, n, rho,
  CAST(row_number() OVER (PARTITION BY segment
       ORDER BY rho DESC NULLS LAST, measure) AS INTEGER) AS position
FROM c
"""

WINE_DENSITY_PROFILE_SQL = f"""
WITH long AS ({_long(WINE_MEASURES)}),
v AS (SELECT * FROM long WHERE value IS NOT NULL),
s AS (SELECT segment, measure, count(*) AS n, stddev_samp(value) AS sd,
             min(value) AS lo, max(value) AS hi
      FROM v GROUP BY segment, measure),
g AS (SELECT segment, measure, n, sd * pow(n, -0.2) AS h,
             lo - 0.5 * (hi - lo) AS x0, 2.0 * (hi - lo) / 999 AS step
      FROM s WHERE n >= 2 AND sd > 0),
grid AS (SELECT g.*, i AS point_index, x0 + i * step AS x
         FROM g, range(0, 1000) t(i))
SELECT grid.segment, grid.measure, CAST(point_index AS INTEGER) AS point_index,
       x, sum(exp(-pow((x - v.value) / h, 2) / 2) / (h * sqrt(2 * pi())))
         / any_value(grid.n) AS density
FROM grid JOIN v ON v.segment = grid.segment AND v.measure = grid.measure
GROUP BY grid.segment, grid.measure, point_index, x
"""

WINE_DEDUPE_SQL = f"""
SELECT min(row_id) AS row_id, count(*) AS copies FROM wine_samples
GROUP BY segment, quality, {", ".join(WINE_MEASURES)}
"""

WINE_STANDARDIZE_SQL = f"""
WITH st AS (SELECT segment, {", ".join(
    f"avg({m}) AS m_{m}, stddev_pop({m}) AS s_{m}" for m in WINE_MEASURES)}
    FROM wine_samples GROUP BY segment)
SELECT row_id, segment, quality, {", ".join(
    f"CASE WHEN s_{m} > 0 THEN ({m} - m_{m}) / s_{m} END AS {m}"
    for m in WINE_MEASURES)}
FROM wine_samples JOIN st USING (segment)
"""
