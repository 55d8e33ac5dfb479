"""Reference SQL (DuckDB dialect) for the catalog, request and recommender
jobs, written the direct way: every request against every pool item.  The
tests compare each Spark job with its statement; tables are registered as
views under their own names."""

from seam.plans.recommend import BOTTOMS, TOPS, SlotConfig

CATALOG_INGEST_SQL = """
WITH cleaned AS (
  SELECT id,
    nullif(nullif(trim(segment, ' '), ''), '-1') AS segment,
    nullif(nullif(trim(file_path, ' '), ''), '-1') AS file_path,
    nullif(nullif(trim(style_folder, ' '), ''), '-1') AS style_folder,
    nullif(nullif(trim(detail, ' '), ''), '-1') AS detail,
    nullif(nullif(trim(texture, ' '), ''), '-1') AS texture,
    nullif(nullif(trim(style, ' '), ''), '-1') AS style,
    nullif(nullif(trim(category, ' '), ''), '-1') AS category,
    list_filter(tokens, lambda t: t IS NULL OR trim(t, ' ') <> '') AS tokens,
    has_label
  FROM garments),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY
    segment ASC NULLS LAST, file_path ASC NULLS LAST,
    style_folder ASC NULLS LAST, detail ASC NULLS LAST,
    texture ASC NULLS LAST, style ASC NULLS LAST, category ASC NULLS LAST,
    tokens ASC NULLS LAST, has_label ASC NULLS LAST) AS rn
  FROM cleaned)
SELECT id, segment, file_path, style_folder, detail, texture, style,
       category, tokens, has_label
FROM ranked WHERE rn = 1
"""

REQUEST_PROFILES_SQL = """
WITH reqs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn
                 FROM outfit_requests) WHERE rn = 1),
slots AS (
  SELECT request_id, gender, 'top' AS slot, top AS raw FROM reqs
  UNION ALL
  SELECT request_id, gender, 'bottom' AS slot, bottom AS raw FROM reqs),
pieces AS (
  SELECT request_id, gender, slot,
    string_split(regexp_replace(
      regexp_replace(regexp_replace(raw, '^\\{', ''), '\\}$', ''),
      ', ([A-Za-z]+=)', chr(1) || '\\1', 'g'), chr(1)) AS parts
  FROM slots WHERE raw IS NOT NULL),
kv AS (
  SELECT request_id, gender, slot,
    list_transform(parts, lambda p: {'k': trim(split_part(p, '=', 1)),
      'v': CASE WHEN strpos(p, '=') > 0
                THEN substr(p, strpos(p, '=') + 1) END}) AS kv
  FROM pieces),
prof AS (
  SELECT request_id, slot,
    nullif(lower(trim(gender)), '') AS gender,
    nullif(trim(list_filter(kv, lambda e: e.k = 'style')[1].v), '') AS style,
    nullif(trim(list_filter(kv, lambda e: e.k = 'texture')[1].v), '') AS texture,
    nullif(trim(list_filter(kv, lambda e: e.k = 'detail')[1].v), '') AS detail,
    nullif(trim(list_filter(kv, lambda e: e.k = 'category')[1].v), '')
      AS category
  FROM kv)
SELECT * FROM prof WHERE texture IS NOT NULL
"""


def _in_list(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


def _pool_sql(cfg: SlotConfig) -> str:
    return f"""
cat AS ({CATALOG_INGEST_SQL}),
prof AS ({REQUEST_PROFILES_SQL}),
items AS (
  SELECT *, trim(string_split(style, ',')[1]) AS s1,
         trim(string_split(style, ',')[2]) AS s2,
         coalesce(category IN ({_in_list(cfg.categories)}), false) AS tier1
  FROM cat WHERE segment IS NOT NULL),
n1 AS (SELECT segment, count(*) AS n1 FROM items WHERE tier1
       GROUP BY segment),
q AS (
  SELECT p.request_id, p.gender AS segment,
    trim(string_split(p.style, ',')[1]) AS q1,
    trim(string_split(p.style, ',')[2]) AS q2,
    list_filter(string_split(concat_ws(' ', p.style, p.texture), ' '),
                lambda t: t <> '') AS qtokens,
    1 + coalesce(n1.n1, 0) < {cfg.min_pool} AS wide
  FROM prof p LEFT JOIN n1 ON n1.segment = p.gender
  WHERE p.slot = '{cfg.slot}' AND p.gender IS NOT NULL),
pool AS (
  SELECT q.request_id, i.id, 1 AS tier
  FROM q JOIN items i ON i.segment = q.segment AND i.tier1
  UNION ALL
  SELECT DISTINCT q.request_id, i.id, 2 AS tier
  FROM q JOIN items i ON i.segment = q.segment AND NOT i.tier1
    AND (i.s1 = q.q1 OR i.s2 = q.q2)
  WHERE q.wide)"""


def candidate_pool_sql(cfg: SlotConfig) -> str:
    return f"WITH {_pool_sql(cfg)} SELECT request_id, id, tier FROM pool"


def recommend_sql(cfg: SlotConfig) -> str:
    return f"""
WITH {_pool_sql(cfg)},
docs AS (
  SELECT p.request_id, p.id, i.tokens FROM pool p JOIN items i ON i.id = p.id
  UNION ALL
  SELECT request_id, -1 AS id, qtokens FROM q),
ndocs AS (SELECT request_id, count(*) AS n FROM docs GROUP BY request_id),
terms AS (
  SELECT request_id, id, t AS term, count(*) AS tf
  FROM (SELECT request_id, id, unnest(tokens) AS t FROM docs)
  GROUP BY request_id, id, t),
dfs AS (SELECT request_id, term, count(*) AS df FROM terms
        GROUP BY request_id, term),
w AS (
  SELECT t.request_id, t.id, t.term,
         t.tf * ln((n.n + 1.0) / (d.df + 1.0)) AS raw
  FROM terms t JOIN dfs d USING (request_id, term)
  JOIN ndocs n USING (request_id)),
norms AS (SELECT request_id, id, sqrt(sum(raw * raw)) AS nrm FROM w
          GROUP BY request_id, id),
uw AS (
  SELECT w.request_id, w.id, w.term,
         CASE WHEN nrm > 0 THEN raw / nrm ELSE 0 END AS wt
  FROM w JOIN norms USING (request_id, id)),
scores AS (
  SELECT a.request_id, a.id, sum(a.wt * b.wt) AS score
  FROM uw a JOIN uw b ON a.request_id = b.request_id AND b.id = -1
    AND a.term = b.term AND a.id <> -1
  GROUP BY a.request_id, a.id),
elig AS (
  SELECT DISTINCT p.request_id, i.id, i.category
  FROM pool p JOIN items i ON i.id = p.id
  WHERE i.has_label AND i.tier1),
cands AS (
  SELECT e.request_id, e.id, e.category, coalesce(s.score, 0.0) AS score
  FROM elig e LEFT JOIN scores s USING (request_id, id)),
capped AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, category
      ORDER BY round(score, 9) DESC, id) AS cr FROM cands)
  WHERE cr <= {cfg.per_category}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id
    ORDER BY round(score, 9) DESC, id) AS rank FROM capped)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, category, score
FROM ranked WHERE rank <= {cfg.k}
"""


CANDIDATE_POOL_SQL = candidate_pool_sql(TOPS)
RECOMMEND_TOPS_SQL = recommend_sql(TOPS)
RECOMMEND_BOTTOMS_SQL = recommend_sql(BOTTOMS)

CATALOG_TFIDF_VECTORS_SQL = f"""
WITH cat AS ({CATALOG_INGEST_SQL}),
docs AS (SELECT id, tokens FROM cat WHERE tokens IS NOT NULL),
n AS (SELECT count(*) AS n FROM docs),
terms AS (SELECT id, t AS term, count(*) AS tf
          FROM (SELECT id, unnest(tokens) AS t FROM docs) GROUP BY id, t),
dfs AS (SELECT term, count(*) AS df FROM terms GROUP BY term),
w AS (SELECT t.id, t.term, t.tf, t.tf * ln((n.n + 1.0) / (d.df + 1.0)) AS raw
      FROM terms t JOIN dfs d USING (term), n),
norms AS (SELECT id, sqrt(sum(raw * raw)) AS nrm FROM w GROUP BY id)
SELECT id, term, tf, CASE WHEN nrm > 0 THEN raw / nrm ELSE 0 END AS weight
FROM w JOIN norms USING (id)
"""

CATEGORY_FREQUENCY_SQL = f"""
WITH cat AS ({CATALOG_INGEST_SQL}),
c AS (SELECT segment, category, count(*) AS items FROM cat
      GROUP BY segment, category)
SELECT segment, category, items,
       items / sum(items) OVER (PARTITION BY segment) AS share
FROM c
"""

CATALOG_PROFILE_MISSING_SQL = """
WITH cols AS (
  SELECT 'id' AS column_name, count(*) AS total_rows,
         count(*) - count(id) AS null_count, 0 AS sentinel_count
  FROM garments
  UNION ALL SELECT 'segment', count(*), count(*) - count(segment),
    count(*) FILTER (WHERE trim(segment, ' ') IN ('', '-1')) FROM garments
  UNION ALL SELECT 'file_path', count(*), count(*) - count(file_path),
    count(*) FILTER (WHERE trim(file_path, ' ') IN ('', '-1')) FROM garments
  UNION ALL SELECT 'style_folder', count(*), count(*) - count(style_folder),
    count(*) FILTER (WHERE trim(style_folder, ' ') IN ('', '-1'))
    FROM garments
  UNION ALL SELECT 'detail', count(*), count(*) - count(detail),
    count(*) FILTER (WHERE trim(detail, ' ') IN ('', '-1')) FROM garments
  UNION ALL SELECT 'texture', count(*), count(*) - count(texture),
    count(*) FILTER (WHERE trim(texture, ' ') IN ('', '-1')) FROM garments
  UNION ALL SELECT 'style', count(*), count(*) - count(style),
    count(*) FILTER (WHERE trim(style, ' ') IN ('', '-1')) FROM garments
  UNION ALL SELECT 'category', count(*), count(*) - count(category),
    count(*) FILTER (WHERE trim(category, ' ') IN ('', '-1')) FROM garments
  UNION ALL SELECT 'tokens', count(*), count(*) - count(tokens),
    count(*) FILTER (WHERE len(tokens) = 0) FROM garments
  UNION ALL SELECT 'has_label', count(*), count(*) - count(has_label), 0
    FROM garments)
SELECT column_name, total_rows, null_count, sentinel_count,
       (null_count + sentinel_count) / total_rows AS missing_share
FROM cols
"""

STYLE_DEMAND_SUPPLY_SQL = f"""
WITH cat AS ({CATALOG_INGEST_SQL}),
prof AS ({REQUEST_PROFILES_SQL}),
d AS (SELECT trim(string_split(style, ',')[1]) AS style, count(*) AS demand
      FROM prof GROUP BY 1),
s AS (SELECT trim(string_split(style, ',')[1]) AS style, count(*) AS supply
      FROM cat WHERE has_label GROUP BY 1)
SELECT coalesce(d.style, s.style) AS style, coalesce(demand, 0) AS demand,
       coalesce(supply, 0) AS supply,
       CASE WHEN coalesce(supply, 0) = 0 THEN NULL
            ELSE coalesce(demand, 0) / supply END AS ratio
FROM d FULL OUTER JOIN s ON d.style = s.style
WHERE coalesce(d.style, s.style) IS NOT NULL
"""

SIMILAR_TOKEN_SETS_SQL = f"""
WITH cat AS ({CATALOG_INGEST_SQL}),
docs AS (SELECT id, tokens, array_to_string(tokens, ' ') AS text FROM cat
         WHERE tokens IS NOT NULL),
vec AS ({CATALOG_TFIDF_VECTORS_SQL}),
texts AS (SELECT text, count(*) AS items, min(id) AS rep FROM docs
          GROUP BY text),
tv AS (SELECT t.text, v.term, v.weight FROM texts t JOIN vec v
       ON v.id = t.rep),
pairs AS (SELECT a.text AS terms_a, b.text AS terms_b,
                 sum(a.weight * b.weight) AS score
          FROM tv a JOIN tv b ON a.term = b.term AND a.text < b.text
          GROUP BY 1, 2)
SELECT p.terms_a, p.terms_b, p.score, ta.items AS items_a,
       tb.items AS items_b
FROM pairs p JOIN texts ta ON ta.text = p.terms_a
JOIN texts tb ON tb.text = p.terms_b
WHERE round(p.score, 9) >= 0.5
"""
