"""DuckDB reference SQL for the exploratory queries."""

from termlens.schemas import AVERAGES, LOGS

COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT {ordinal} AS ordinal, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
           count(*) AS row_count,
           count({field.name}) {f"FILTER (NOT isnan({field.name}))" if field.name in AVERAGES else ""} AS non_null
    FROM user_logs
    """ for ordinal, field in enumerate(LOGS, start=1))

LOGS_WITH_DEPARTMENT_SQL = (
    "SELECT userid, courseid, name FROM user_logs JOIN departments ON depart = id"
)

ASSESSMENT_KINDS_SQL = """
SELECT name_vatt, name_formopril, count(*) AS log_rows, count(DISTINCT userid) AS students,
       avg(namer_level) AS avg_grade
FROM user_logs WHERE depart IN (SELECT id FROM departments) GROUP BY ALL
"""
