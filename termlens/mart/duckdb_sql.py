"""DuckDB SQL definitions of the mart and its rollups."""

from termlens.duckdb_sql import (
    ENROLMENTS_SQL,
    HAS_ENROLMENT_KEY,
    LOG_COLUMNS,
    MIN_NAMES_SQL,
    latest_rows_sql,
)

ACTIVITY_CATEGORY = """
['низкая', 'средняя', 'средняя', 'высокая'][ntile(4) OVER (ORDER BY total_events NULLS LAST, student_id, course_id)]
"""


def _rounded_ratio_sql(numerator: str, denominator: str, precision: int) -> str:
    """Build SQL for a two-decimal ratio, rounded with integer arithmetic because DuckDB divides decimals as doubles."""
    hundredths = f"sign({numerator}) * ((200 * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0))"
    return f"try_cast(({hundredths})::BIGINT * 0.01 AS DECIMAL({precision}, 2))"


def build_mart_sql(logs: str, departments: str, run_time: str) -> str:
    """Build the SQL for an initial load of the mart from the given tables or subqueries."""
    return f"""
    WITH entries AS (SELECT * FROM {logs} WHERE {HAS_ENROLMENT_KEY}),
    measures AS (
        SELECT userid AS student_id, courseid AS course_id,
               max(coalesce(MAP {{1: 'бакалавриат', 2: 'магистратура', 3: 'специалитет', 4: 'аспирантура'}}[leveled],
                            'не определено')) AS education_level,
               max(coalesce(MAP {{1: 'бюджет', 2: 'контракт'}}[name_osno], 'не определено')) AS education_base,
               sum(s_all)::BIGINT AS total_events,
               sum(s_course_viewed)::BIGINT AS total_course_views,
               sum(s_q_attempt_viewed)::BIGINT AS total_quiz_views,
               sum(s_a_course_module_viewed)::BIGINT AS total_module_views,
               sum(s_a_submission_status_viewed)::BIGINT AS total_submissions,
               count(DISTINCT num_week) AS weeks,
               count(DISTINCT num_week) FILTER (s_all > 0) AS active_weeks,
               bool_or(s_all > 0) AS ever_active,
               first(num_week ORDER BY s_all DESC NULLS FIRST, num_week NULLS LAST) AS peak_activity_week
        FROM entries GROUP BY userid, courseid
    )
    SELECT student_id, course_id, depart AS department_id,
           (SELECT min(name) FROM {departments} WHERE id = depart) AS department_name,
           education_level, education_base, num_sem AS semester, kurs AS course_year, namer_level AS final_grade,
           total_events, {_rounded_ratio_sql("total_events", "weeks", 10)} AS avg_weekly_events,
           total_course_views, total_quiz_views, total_module_views, total_submissions, peak_activity_week,
           CASE WHEN ever_active THEN {_rounded_ratio_sql("active_weeks", "weeks", 5)} END AS consistency_score,
           {ACTIVITY_CATEGORY} AS activity_category, TIMESTAMP '{run_time}' AS last_update
    FROM measures JOIN ({latest_rows_sql("entries")}) ON student_id = userid AND course_id = courseid
    """


ACTIVITY_HISTORY_SQL = f"""
WITH entries AS (SELECT * FROM user_logs WHERE {HAS_ENROLMENT_KEY} AND num_week BETWEEN 1 AND 53),
measures AS (
    SELECT as_of_week, userid AS student_id, courseid AS course_id, sum(s_all)::BIGINT AS total_events,
           count(DISTINCT num_week) AS weeks, count(DISTINCT num_week) FILTER (s_all > 0) AS active_weeks,
           first(num_week ORDER BY s_all DESC NULLS FIRST, num_week) AS peak_activity_week
    FROM entries JOIN (SELECT DISTINCT num_week AS as_of_week FROM entries) ON num_week <= as_of_week GROUP BY ALL
)
SELECT *, lag(activity_category) OVER (PARTITION BY student_id, course_id ORDER BY as_of_week) AS previous_category
FROM (SELECT as_of_week, student_id, course_id, total_events,
             {_rounded_ratio_sql("total_events", "weeks", 10)} AS avg_weekly_events, peak_activity_week,
             CASE WHEN active_weeks > 0 THEN {_rounded_ratio_sql("active_weeks", "weeks", 5)} END AS consistency_score,
             {ACTIVITY_CATEGORY.replace("ORDER BY", "PARTITION BY as_of_week ORDER BY")} AS activity_category
      FROM measures)
"""

DEPARTMENT_SCORECARD_SQL = f"""
SELECT depart AS department_id, name AS department_name, count(*) AS enrolments,
       count(DISTINCT userid) AS students, count(DISTINCT courseid) AS courses, avg(grade) AS avg_grade,
       avg((grade = 2)::INT) AS fail_share, avg(s_all) AS avg_events,
       count(*) FILTER (NOT ever_active) AS never_active
FROM ({ENROLMENTS_SQL}) LEFT JOIN ({MIN_NAMES_SQL}) ON depart = id GROUP BY depart, name
"""

GRADE_BY_ACTIVITY_CATEGORY_SQL = f"""
SELECT activity_category, final_grade, count(*) AS enrolments,
       count(*) / sum(count(*)) OVER (PARTITION BY activity_category) AS share
FROM (SELECT final_grade, {ACTIVITY_CATEGORY} AS activity_category
      FROM (SELECT final_grade, s_all AS total_events, userid AS student_id, courseid AS course_id
            FROM ({ENROLMENTS_SQL})))
GROUP BY activity_category, final_grade
"""

_LOGS_AND_FEED_SQL = (
    f"(SELECT * FROM user_logs UNION ALL SELECT {LOG_COLUMNS} FROM log_feed)"
)

STALE_BASE_FIELDS_SQL = f"""
SELECT * FROM (
    SELECT userid AS student_id, courseid AS course_id,
           unnest(['department_id', 'semester', 'course_year', 'final_grade']) AS field,
           unnest([s.depart, s.num_sem, s.kurs, s.namer_level]) AS stored_value,
           unnest([c.depart, c.num_sem, c.kurs, c.namer_level]) AS current_value
    FROM ({latest_rows_sql("user_logs")}) s JOIN ({latest_rows_sql(_LOGS_AND_FEED_SQL)}) c USING (userid, courseid)
) WHERE stored_value IS DISTINCT FROM current_value
"""
