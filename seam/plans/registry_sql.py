"""Reference SQL (DuckDB dialect) for the registry jobs."""

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

REGISTRY_VALIDATION_SQL = f"""
WITH t AS (
  SELECT id, {_TRIM.format(c='username')} AS name,
         {_TRIM.format(c='age')} AS age, {_TRIM.format(c='user_id')} AS code
  FROM registry_users),
r AS (
  SELECT id, list_filter([
    CASE WHEN name IS NULL OR name IN ('', 'None') THEN 'name_missing' END,
    CASE WHEN NOT (name IS NULL OR name IN ('', 'None'))
      AND len(list_filter(string_split(name, ' '), lambda p: p = ''
          OR NOT regexp_full_match(p, '[\\p{{L}}\\p{{Nd}}]+'))) > 0
      THEN 'name_chars' END,
    CASE WHEN length(name) > 20 THEN 'name_length' END,
    CASE WHEN NOT coalesce(regexp_full_match(age, '[0-9]+'), false)
      THEN 'age_not_digits' END,
    CASE WHEN NOT coalesce(regexp_full_match(code, '[0-9]{{6}}'), false)
      THEN 'code_invalid' END], lambda x: x IS NOT NULL) AS reasons
  FROM t)
SELECT id, len(reasons) = 0 AS accepted, reasons FROM r
"""

REGISTRY_CLEAN_SQL = f"""
WITH t AS (
  SELECT id, username, image_path, {_TRIM.format(c='age')} AS a,
    trim(regexp_replace(regexp_replace(username, '[^\\p{{L}}\\p{{Nd}} ]', '',
         'g'), ' +', ' ', 'g')) AS squeezed
  FROM registry_users)
SELECT id,
  CASE WHEN {_TRIM.format(c='username')} = 'None' THEN NULL
       ELSE nullif(squeezed, '') END AS username,
  CASE WHEN regexp_full_match(a, '-?[0-9]+') THEN
    TRY_CAST(greatest(TRY_CAST(a AS BIGINT), 1) AS INTEGER) END AS age,
  CASE WHEN {_TRIM.format(c='image_path')} = 'None' THEN NULL
       ELSE image_path END AS image_path
FROM t
"""

REGISTRY_LOOKUP_SQL = f"""
SELECT id, username,
  CASE WHEN {_TRIM.format(c='image_path')} NOT IN ('None', '')
        AND split_part({_TRIM.format(c='image_path')}, '/', -1) <> ''
       THEN 1 ELSE 0 END AS has_image
FROM registry_users
"""
