"""Building blocks of the DuckDB SQL that states what the batch jobs return.

Each job module keeps the SQL of its jobs as top-level constants next to the
code; tests run them in DuckDB over views named like the tables and compare.
The decoding blocks below apply the same payload rules as
:mod:`ciflow.functions.payloads` in DuckDB's JSON functions: a value is valid
when ``json_valid`` holds, and of a repeated field the last occurrence counts.
(DuckDB also accepts ``NaN`` and trailing commas, which the Spark codecs reject.)
"""

from __future__ import annotations

# The rows of a log with the part, 1 to 4, that they lie in: equal spans of offsets in each log partition.
LOG_PARTS_SQL = """
SELECT * EXCLUDE (lo, hi), CAST((log_offset - lo) // ((hi - lo) // 4 + 1) + 1 AS INTEGER) AS part FROM (
  SELECT *, min(log_offset) OVER (PARTITION BY log_partition) AS lo, max(log_offset) OVER (PARTITION BY log_partition) AS hi
  FROM {log})"""


def last_field(obj: str, field: str) -> str:
    """DuckDB expression: the JSON value of the last ``field`` of JSON object ``obj``, else null."""
    keys = f"json_keys({obj})"
    return (
        f"CASE WHEN list_contains({keys}, '{field}') THEN "
        f"json_extract({obj}, '$.*')[len({keys}) - list_position(list_reverse({keys}), '{field}') + 1] END"
    )


def parsed(table: str) -> str:
    """Rows of ``table`` with ``_v`` (value when valid JSON) and ``_o`` (value when a JSON object)."""
    return (
        "SELECT *, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o FROM "
        f"(SELECT *, CASE WHEN json_valid(value) THEN value END AS _v FROM {table})"
    )


def decoded_single_field(table: str, field: str, out: str) -> str:
    """Rows of ``table`` with ``out`` (the field's string) and ``reason`` as the Spark decoders give them."""
    return f"""
SELECT * EXCLUDE (_v, _o, _f),
  CASE WHEN value IS NULL THEN 'null_value' WHEN _v IS NULL THEN 'malformed'
       WHEN _f IS NULL THEN 'missing_field' WHEN json_type(_f) <> 'VARCHAR' THEN 'wrong_type' END AS reason,
  CASE WHEN json_type(_f) = 'VARCHAR' THEN json_extract_string(_f, '$') END AS {out}
FROM (SELECT *, {last_field('_o', field)} AS _f FROM ({parsed(table)}))"""


def decoded_builds(table: str) -> str:
    """Rows of ``table`` with ``number``, ``repo`` and ``reason`` as the build decoder gives them."""
    integer = "json_type(_num) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(CAST(_num AS VARCHAR) AS BIGINT) IS NOT NULL"
    return f"""
SELECT * EXCLUDE (_v, _o, _num, _hook, _ho, _r),
  CASE WHEN reason IS NULL THEN TRY_CAST(CAST(_num AS VARCHAR) AS BIGINT) END AS number,
  CASE WHEN reason IS NULL THEN json_extract_string(_r, '$') END AS repo
FROM (
SELECT *,
  CASE WHEN value IS NULL THEN 'null_value' WHEN _v IS NULL THEN 'malformed'
       WHEN _num IS NULL OR _hook IS NULL OR (_ho IS NOT NULL AND _r IS NULL) THEN 'missing_field'
       WHEN NOT ({integer}) OR _ho IS NULL OR json_type(_r) <> 'VARCHAR' THEN 'wrong_type' END AS reason
FROM (SELECT *, {last_field('_ho', 'repo')} AS _r FROM (
  SELECT *, CASE WHEN json_type(_hook) = 'OBJECT' THEN _hook END AS _ho FROM (
    SELECT *, {last_field('_o', 'number')} AS _num, {last_field('_o', 'webhook')} AS _hook FROM ({parsed(table)})))))"""
