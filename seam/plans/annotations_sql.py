"""Reference SQL (DuckDB dialect) for the annotation document jobs, using
DuckDB's JSON path functions."""

_DOCS = """
WITH raw AS (
  SELECT doc_id, file_name, style_folder,
         regexp_replace(body, '^' || chr(65279), '') AS b
  FROM annotation_docs),
flag AS (
  SELECT * REPLACE (CASE WHEN valid THEN b END AS b), valid FROM (
    SELECT *, CASE WHEN json_valid(b) THEN json_type(b) = 'OBJECT'
                   ELSE false END AS valid FROM raw)),
v AS (SELECT * FROM flag WHERE valid)"""

_L = '$."데이터셋 정보"."데이터셋 상세설명"."라벨링"'
_P = '$."데이터셋 정보"."데이터셋 상세설명"."폴리곤좌표"'


def _nonempty(path: str) -> str:
    return (f"coalesce(json_type(json_extract(b, '{path}')) = 'OBJECT' AND "
            f"len(json_keys(json_extract(b, '{path}'))) > 0, false)")


_SLOTS = ["아우터", "하의", "원피스", "상의"]

ANNOTATION_INGEST_SQL = _DOCS + f"""
SELECT doc_id,
  json_extract_string(b, '$."이미지 정보"."이미지 파일명"') AS image_file,
  TRY_CAST(json_extract_string(b, '$."이미지 정보"."이미지 너비"') AS INTEGER)
    AS image_width,
  TRY_CAST(json_extract_string(b, '$."이미지 정보"."이미지 높이"') AS INTEGER)
    AS image_height,
  try_strptime(json_extract_string(b, '$."데이터셋 정보"."파일 생성일자"'),
               '%Y-%m-%d %H:%M:%S') AS created_at,
  lower(trim(json_extract_string(b, '{_L}."스타일"[0]."스타일"'))) AS style,
  lower(trim(json_extract_string(b, '{_L}."스타일"[0]."서브스타일"')))
    AS sub_style,
  CAST({" + ".join(f"CAST({_nonempty(f'{_L}.\"{s}\"[0]')} AS INTEGER)"
                   for s in _SLOTS)} AS INTEGER) AS n_slots
FROM v
"""

_USABLE = " OR ".join(
    f"({_nonempty(f'{_L}.\"{s}\"[0]')} AND {_nonempty(f'{_P}.\"{s}\"[0]')})"
    for s in _SLOTS)

ANNOTATION_AUDIT_SQL = f"""
WITH raw AS (
  SELECT doc_id, file_name, style_folder,
         regexp_replace(body, '^' || chr(65279), '') AS b
  FROM annotation_docs),
flag AS (
  SELECT * REPLACE (CASE WHEN valid THEN b END AS b), valid FROM (
    SELECT *, CASE WHEN json_valid(b) THEN json_type(b) = 'OBJECT'
                   ELSE false END AS valid FROM raw)),
u AS (SELECT doc_id, {_USABLE} AS usable FROM flag WHERE valid)
SELECT style_folder, count(*) AS docs,
  count(*) FILTER (WHERE NOT valid) AS malformed,
  count(*) FILTER (WHERE valid AND NOT usable) AS unusable,
  count(*) FILTER (WHERE valid AND usable) AS usable
FROM flag LEFT JOIN u USING (doc_id)
GROUP BY style_folder
"""

ANNOTATION_CATALOG_SQL = _DOCS + ",\ns AS (" + " UNION ALL ".join(
    f"SELECT doc_id, style_folder, '{s}' AS slot, "
    f"lower(trim(json_extract_string(b, '{_L}.\"스타일\"[0].\"스타일\"'))) "
    f"AS style, json_extract(b, '{_L}.\"{s}\"[0]') AS lab, "
    f"{_nonempty(f'{_L}.\"{s}\"[0]')} AS ok FROM v" for s in _SLOTS) + """)
SELECT doc_id, slot, style_folder, style,
  json_extract_string(lab, '$."카테고리"') AS category,
  coalesce(CAST(json_extract(lab, '$."소재"') AS VARCHAR[]), []) AS materials,
  json_extract_string(lab, '$."디테일"[0]') AS first_detail,
  json_extract_string(lab, '$."색상"') AS colour
FROM s WHERE ok
"""

STYLE_FOLDER_SAMPLE_SQL = """
SELECT style_folder, CAST(rank AS INTEGER) AS rank, doc_id, file_name FROM (
  SELECT style_folder, doc_id, file_name, row_number() OVER (
    PARTITION BY style_folder ORDER BY file_name, doc_id) AS rank
  FROM annotation_docs) WHERE rank <= 100
"""
