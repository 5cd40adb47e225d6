"""DuckDB reference queries for the loads and type repairs."""

from pyspark.sql.types import StructType

from termlens.schemas import AVERAGES, COUNTERS, DEPARTMENTS, LOGS, LOOSE_LOGS

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_FIELD_PATTERN = '((?:[^,"]|"[^"]*")*)'


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _cast_sql(name: str, dtype: str) -> str:
    text = f"trim({name}, ' ')"
    if dtype == "string":
        return f"CASE WHEN length({name}) <= 255 THEN {name} END"
    if dtype == "double":
        normalized = f"replace({text}, ',', '.')"
        return f"CASE WHEN regexp_full_match({normalized}, '{_NUMBER_PATTERN}|NaN') THEN try_cast({normalized} AS DOUBLE) END"
    if dtype == "date":
        pattern = r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}"
        return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '%d.%m.%Y')::DATE END"
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {dtype}) END"


def _cast_fails_sql(name: str, dtype: str) -> str:
    return f"({name} IS NOT NULL AND {_cast_sql(name, dtype)} IS NULL)"


def _typed_columns_sql(schema: StructType) -> str:
    return ", ".join(
        f"{_cast_sql(f't.{name}', dtype)} AS {name}"
        for name, dtype in _get_column_types(schema).items()
    )


def _any_cast_fails_sql(schema: StructType) -> str:
    return " OR ".join(
        _cast_fails_sql(f"t.{name}", dtype)
        for name, dtype in _get_column_types(schema).items()
    )


def _bad_columns_sql(types: dict[str, str]) -> str:
    names = ", ".join(
        f"CASE WHEN {_cast_fails_sql(f't.{name}', dtype)} THEN '{name}' END"
        for name, dtype in types.items()
    )
    return f"nullif(concat_ws(',', {names}), '')"


def _parse_records_sql(table: str, schema: StructType) -> str:
    fields = ", ".join(
        f"""CASE WHEN regexp_full_match(f[{i}], '"([^"]|"")*"') THEN replace(f[{i}][2:-2], '""', '"')"""
        f" ELSE nullif(f[{i}], '') END AS {name}"
        for i, name in enumerate(schema.names, start=1)
    )
    return f"""
    SELECT file_id, line_no, well_formed, {fields}
    FROM (SELECT *, regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{{len(schema) - 1}}}') AS well_formed,
                 regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1) AS f
          FROM {table} QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id))
    """


def _load_valid_files_sql(table: str, schema: StructType) -> str:
    return f"""
    SELECT {_typed_columns_sql(schema)} FROM ({_parse_records_sql(table, schema)}) t
    QUALIFY NOT bool_or(NOT well_formed OR {_any_cast_fails_sql(schema)}) OVER (PARTITION BY file_id)
    """


LOADED_LOOSE_LOGS_SQL = _load_valid_files_sql("log_csv_lines", LOOSE_LOGS)

LOADED_LOGS_SQL = _load_valid_files_sql("log_csv_lines", LOGS)

LOADED_DEPARTMENTS_SQL = _load_valid_files_sql("department_csv_lines", DEPARTMENTS)

STAGED_LINES_SQL = f"SELECT * EXCLUDE (well_formed) FROM ({_parse_records_sql('log_csv_lines', LOGS)}) WHERE well_formed"

VALID_LINES_SQL = f"SELECT {_typed_columns_sql(LOGS)} FROM ({STAGED_LINES_SQL}) t WHERE NOT ({_any_cast_fails_sql(LOGS)})"

EXPORT_AUDIT_SQL = f"""
SELECT file_id, count(line_no) AS records, count(problem) AS bad_lines,
       min(line_no) FILTER (problem IS NOT NULL) AS first_bad_line,
       first(problem ORDER BY line_no) FILTER (problem IS NOT NULL) AS first_problem, bad_lines = 0 AS accepted
FROM (SELECT file_id, line_no,
             CASE WHEN trim(line_text, ' ') = '' THEN 'blank line'
                  WHEN NOT regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN 'unclosed quote'
                  WHEN NOT well_formed THEN 'wrong field count'
                  ELSE 'invalid value in ' || {_bad_columns_sql(_get_column_types(LOGS))} END AS problem
      FROM ({_parse_records_sql("log_csv_lines", LOGS)}) t JOIN log_csv_lines USING (file_id, line_no))
RIGHT JOIN (SELECT DISTINCT file_id FROM log_csv_lines) USING (file_id)
GROUP BY file_id
"""

CONVERTED_STAGED_LOGS_SQL = f"SELECT {_typed_columns_sql(LOGS)} FROM user_logs_staging t WHERE NOT ({_any_cast_fails_sql(LOGS)})"

_REPAIR_TYPES = {
    name: dtype
    for name, dtype in _get_column_types(LOGS).items()
    if dtype != _get_column_types(LOOSE_LOGS)[name]
}
_REPAIRED_COLUMNS_SQL = ", ".join(
    f"{_cast_sql(f't.{name}', dtype)} AS {name}"
    for name, dtype in _REPAIR_TYPES.items()
)

REPAIRED_LOGS_SQL = f"SELECT * REPLACE ({_REPAIRED_COLUMNS_SQL}), {_bad_columns_sql(_REPAIR_TYPES)} AS bad_columns FROM user_logs_loose t"

TYPE_REPAIR_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT {ordinal} AS ordinal, '{name}' AS column_name, '{source_type}' AS type_before,
           '{_get_column_types(LOGS)[name]}' AS type_after, count({name}) AS non_null,
           count(*) FILTER ({_cast_fails_sql(name, _REPAIR_TYPES[name]) if name in _REPAIR_TYPES else "false"}) AS bad_values
    FROM user_logs_loose
    """
    for ordinal, (name, source_type) in enumerate(
        _get_column_types(LOOSE_LOGS).items(), start=1
    )
)

REPAIRED_MEAN_SQL = f"""
SELECT avg(x) FILTER (isfinite(x)) AS avg_activity, count(*) FILTER (isfinite(x)) AS values_used,
       count(s_all_avg) - count(*) FILTER (isfinite(x)) AS bad_values
FROM (SELECT s_all_avg, {_cast_sql("s_all_avg", "double")} AS x FROM user_logs_loose)
"""

_COERCED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN regexp_full_match({name}, ' *{_NUMBER_PATTERN} *') THEN try_cast(trim({name}) AS DOUBLE) END AS {name}"
    for name in LOGS.names
    if name in COUNTERS + AVERAGES
)

COERCED_ACTIVITY_SQL = (
    f"SELECT courseid, userid, num_week, {_COERCED_COLUMNS_SQL} FROM user_logs_staging"
)
