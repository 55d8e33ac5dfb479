"""Reference SQL (DuckDB dialect) for the classifier evaluation and
training-log jobs."""

_DECODED = """
WITH e AS (
  SELECT vec_id AS id, label,
         list_transform(embedding[1:10], lambda x: CAST(x AS DOUBLE)) AS s
  FROM embeddings
  WHERE len(embedding) >= 10
    AND len(list_filter(embedding[1:10], lambda x: x IS NULL OR isnan(x))) = 0),
d AS (
  SELECT id, label,
    CAST(list_position(s, list_max(s)) - 1 AS INTEGER) AS predicted,
    1.0 / list_sum(list_transform(s, lambda x: exp(x - list_max(s))))
      AS max_prob,
    list_transform(list_sort(list_transform(s, lambda x, i: {'k': -x,
      'i': CAST(i - 1 AS INTEGER)}))[1:3], lambda e: e.i) AS top3
  FROM e)"""

PREDICTION_DECODE_SQL = _DECODED + " SELECT * FROM d"

CLASS_ACCURACY_SQL = _DECODED + """
SELECT label, count(*) AS rows,
       count(*) FILTER (WHERE predicted = label) AS correct,
       count(*) FILTER (WHERE predicted = label) / count(*) AS accuracy
FROM d WHERE label IS NOT NULL GROUP BY ROLLUP (label)
"""

CONFUSION_MATRIX_SQL = _DECODED + """,
x AS (SELECT * FROM d WHERE label IS NOT NULL),
c AS (SELECT label AS k FROM x UNION SELECT predicted FROM x),
g AS (SELECT a.k AS true_label, b.k AS predicted FROM c a, c b),
n AS (SELECT label AS true_label, predicted, count(*) AS n FROM x
      GROUP BY 1, 2),
f AS (SELECT g.true_label, g.predicted, coalesce(n.n, 0) AS n
      FROM g LEFT JOIN n USING (true_label, predicted))
SELECT true_label, predicted, n,
  CASE WHEN sum(n) OVER (PARTITION BY true_label) > 0
       THEN n / sum(n) OVER (PARTITION BY true_label) END AS row_share
FROM f
"""

_EPOCHS = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
    ORDER BY ts NULLS FIRST, event_id NULLS FIRST, value NULLS FIRST,
             event_type NULLS FIRST, props NULLS FIRST) AS p FROM events),
l AS (
  SELECT user_id AS run, CAST(floor((p - 1) / 10) + 1 AS INTEGER) AS epoch,
    CASE WHEN p % 5 = 0 THEN 'valid' ELSE 'train' END AS phase,
    1 + event_id % 4 AS n, value / 10 AS loss,
    event_id % (1 + event_id % 4 + 1) AS correct
  FROM r WHERE value IS NOT NULL),
m AS (
  SELECT run, epoch, phase, sum(n) AS samples,
    sum(loss * n) / sum(n) AS loss, sum(correct) / sum(n) AS accuracy
  FROM l GROUP BY run, epoch, phase)"""

EPOCH_METRICS_SQL = _EPOCHS + " SELECT * FROM m"

BEST_EPOCH_SQL = _EPOCHS + """,
b AS (SELECT *, row_number() OVER (PARTITION BY run
        ORDER BY accuracy DESC, epoch) AS rn FROM m WHERE phase = 'valid')
SELECT run, epoch, accuracy, loss FROM b WHERE rn = 1
"""
