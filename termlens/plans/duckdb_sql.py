"""DuckDB reference queries for the end-to-end jobs."""

from termlens.charts import duckdb_sql as charts
from termlens.duckdb_sql import (
    HAS_ENROLMENT_KEY,
    LATEST_FIRST,
    LOG_COLUMNS,
    MESSAGES_SQL,
)
from termlens.ingest.duckdb_sql import LOADED_DEPARTMENTS_SQL, LOADED_LOGS_SQL
from termlens.mart.duckdb_sql import ACTIVITY_CATEGORY, build_mart_sql
from termlens.reports import duckdb_sql as reports
from termlens.schemas import MART, MART_KEY

_FIRST_RUN = "2024-06-30 02:00:00"
_LAST_RUN = "2024-07-08 02:00:00"
_FEED_LOGS = f"(SELECT {LOG_COLUMNS} FROM ({MESSAGES_SQL}))"
_ALL_LOGS = f"(SELECT * FROM user_logs UNION ALL {_FEED_LOGS})"

_PRESERVED_COLUMNS = ", ".join(
    f"if(o.student_id IS NULL, n.{name}, o.{name}) AS {name}"
    for name in (
        "department_id",
        "semester",
        "course_year",
        "final_grade",
        "last_update",
    )
)
_RECOMPUTED_COLUMNS = ", ".join(
    f"if(n.student_id IS NULL, o.{name}, n.{name}) AS {name}"
    for name in MART.names
    if name.startswith(("education_", "total_", "avg_", "peak_"))
)

BUILT_MART_SQL = build_mart_sql("user_logs", "departments", _FIRST_RUN)

REBUILT_MART_SQL = build_mart_sql(_ALL_LOGS, "departments", _LAST_RUN)

MART_FROM_CSV_SQL = f"""
WITH directory AS ({LOADED_DEPARTMENTS_SQL}) SELECT * FROM ({build_mart_sql(f"({LOADED_LOGS_SQL})", "directory", _FIRST_RUN)})
"""

REFRESHED_MART_SQL = f"""
SELECT * REPLACE ((SELECT min(name) FROM departments WHERE id = department_id) AS department_name)
FROM (SELECT n.* REPLACE ({_PRESERVED_COLUMNS})
      FROM ({REBUILT_MART_SQL}) n
      LEFT JOIN ({BUILT_MART_SQL}) o ON n.student_id = o.student_id AND n.course_id = o.course_id)
"""

_CHANGE_FLAGS = ", ".join(
    f"o.{name} IS DISTINCT FROM n.{name} AS {name}"
    for name in MART.names
    if name not in MART_KEY
)

REFRESH_CHANGES_SQL = f"""
WITH compared AS (
    SELECT o.student_id IS NULL AS added, {_CHANGE_FLAGS}
    FROM ({REFRESHED_MART_SQL}) n
    LEFT JOIN ({BUILT_MART_SQL}) o ON n.student_id = o.student_id AND n.course_id = o.course_id
    UNION ALL BY NAME SELECT NULL AS added
)
SELECT column_name, count(*) FILTER (added) AS added_rows, count(*) FILTER (differs AND NOT added) AS changed_rows,
       count(*) FILTER (NOT differs AND NOT added) AS unchanged_rows
FROM compared UNPIVOT INCLUDE NULLS (differs FOR column_name IN (COLUMNS(* EXCLUDE (added)))) GROUP BY column_name
"""

MART_AFTER_RELOAD_SQL = f"""
WITH directory AS ({LOADED_DEPARTMENTS_SQL}),
merged AS (
    SELECT coalesce(o.student_id, n.student_id) AS student_id, coalesce(o.course_id, n.course_id) AS course_id,
           {_PRESERVED_COLUMNS}, {_RECOMPUTED_COLUMNS}, o.department_name AS stored_name,
           if(a.userid IS NULL, o.consistency_score, n.consistency_score) AS consistency_score
    FROM ({BUILT_MART_SQL}) o
    FULL JOIN ({build_mart_sql(_FEED_LOGS, "directory", _LAST_RUN)}) n
           ON n.student_id = o.student_id AND n.course_id = o.course_id
    LEFT JOIN (SELECT DISTINCT userid, courseid FROM log_feed WHERE s_all > 0) a
           ON a.userid = n.student_id AND a.courseid = n.course_id
)
SELECT {", ".join(MART.names)}
FROM (SELECT *, if(id IS NULL, stored_name, name) AS department_name, {ACTIVITY_CATEGORY} AS activity_category
      FROM merged LEFT JOIN (SELECT id, min(name) AS name FROM directory GROUP BY id) ON id = department_id)
"""

REPLAYED_MART_SQL = f"""
WITH seen AS (
    SELECT *, TIMESTAMP '{_FIRST_RUN}' AS first_run FROM user_logs
    UNION ALL
    SELECT {LOG_COLUMNS},
           (SELECT min(run) FROM generate_series(TIMESTAMP '{_FIRST_RUN}', TIMESTAMP '{_LAST_RUN}', INTERVAL 1 DAY)
                                 runs(run) WHERE sent_at < run)
    FROM ({MESSAGES_SQL}) WHERE sent_at < TIMESTAMP '{_LAST_RUN}'
), first_seen AS (
    SELECT * FROM seen WHERE {HAS_ENROLMENT_KEY}
    QUALIFY row_number() OVER (PARTITION BY userid, courseid ORDER BY first_run, {LATEST_FIRST}) = 1
)
SELECT m.* REPLACE (depart AS department_id, (SELECT min(name) FROM departments WHERE id = depart) AS department_name,
                    num_sem AS semester, kurs AS course_year, namer_level AS final_grade, first_run AS last_update)
FROM ({build_mart_sql("seen", "departments", _LAST_RUN)}) m JOIN first_seen ON student_id = userid AND course_id = courseid
"""

REPORT_HEADLINES_SQL = f"""
SELECT ({reports.DEPARTMENT_COUNT_SQL}) AS departments,
       ({reports.COURSE_COUNT_SQL}) AS courses,
       ({reports.SHARED_COURSE_COUNT_SQL}) AS shared_courses,
       (SELECT userid FROM ({reports.MOST_ACTIVE_STUDENT_SQL})) AS most_active_userid,
       ({reports.PEAK_WEEK_SQL}) AS peak_week,
       (SELECT name FROM ({reports.COURSES_PER_DEPARTMENT_SQL}) WHERE place = 1) AS busiest_department,
       (SELECT name FROM ({reports.GRADE_LEADERS_SQL}) WHERE category = 'Отличники') AS excellent_department,
       (SELECT name FROM ({reports.GRADE_LEADERS_SQL}) WHERE category = 'Двоечники') AS failing_department
"""

CHART_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{dataset}' AS dataset, count(*) AS row_count FROM ({sql})"
    for dataset, sql in {
        "students_per_semester": charts.STUDENTS_PER_SEMESTER_SQL,
        "students_per_department": charts.STUDENTS_PER_DEPARTMENT_SQL,
        "department_size_vs_grade": charts.DEPARTMENT_SIZE_VS_GRADE_SQL,
        "stacked_weekly_activity": charts.STACKED_WEEKLY_ACTIVITY_SQL,
        "weekly_activity_by_year": charts.WEEKLY_ACTIVITY_BY_YEAR_SQL,
        "weekly_activity_by_grade": charts.WEEKLY_ACTIVITY_BY_GRADE_SQL,
        "activity_box_stats": charts.BOX_STATS_SQL,
        "funnel_by_level": charts.FUNNEL_BY_LEVEL_SQL,
        "funnel_by_grade": charts.FUNNEL_BY_GRADE_SQL,
    }.items()
)
