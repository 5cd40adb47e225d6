"""DuckDB reference queries for the chart datasets."""

from termlens.duckdb_sql import MIN_NAMES_SQL, hazen_quantile

_GRADE_NAME = """
CASE namer_level WHEN 2 THEN 'Двоечники' WHEN 3 THEN 'Троечники' WHEN 4 THEN 'Хорошисты' WHEN 5 THEN 'Отличники' END
"""
_LEVEL_NAME = """
CASE leveled WHEN 1 THEN 'Бакалавриат' WHEN 2 THEN 'Магистратура' WHEN 3 THEN 'Специалитет'
             WHEN 4 THEN 'Аспирантура' END
"""

STUDENTS_PER_SEMESTER_SQL = """
SELECT num_sem, count(DISTINCT userid) AS num_students FROM user_logs WHERE num_sem IS NOT NULL GROUP BY ALL
"""

STUDENTS_PER_DEPARTMENT_SQL = """
SELECT *, (row_number() OVER (ORDER BY num_students, name))::INT AS place
FROM (SELECT name, count(DISTINCT userid) AS num_students
      FROM user_logs JOIN departments ON depart = id WHERE name IS NOT NULL GROUP BY name)
"""

DEPARTMENT_SIZE_VS_GRADE_SQL = f"""
SELECT name, count(DISTINCT userid) AS num_students, avg(namer_level) AS avg_grade
FROM (SELECT * FROM user_logs
      QUALIFY row_number() OVER (PARTITION BY userid, courseid
                                 ORDER BY num_week NULLS LAST, depart NULLS LAST, namer_level NULLS LAST) = 1)
JOIN ({MIN_NAMES_SQL}) ON depart = id
WHERE name IS NOT NULL GROUP BY name
"""

STACKED_WEEKLY_ACTIVITY_SQL = """
SELECT *, (sum(events) OVER (PARTITION BY num_sem, num_week ORDER BY kurs))::BIGINT AS stack_top
FROM (SELECT num_sem, num_week, kurs, coalesce(sum(s_all), 0)::BIGINT AS events FROM user_logs
      WHERE num_sem IS NOT NULL AND num_week IS NOT NULL AND kurs IS NOT NULL GROUP BY ALL)
"""

WEEKLY_ACTIVITY_BY_YEAR_SQL = """
SELECT num_week, kurs,
       CASE WHEN kurs BETWEEN 1 AND 4 THEN kurs || ' курс (Бак/Спец)' WHEN kurs = 5 THEN '5 курс (Спец)'
            WHEN kurs IN (6, 7) THEN (kurs - 5) || ' курс (Маг)' ELSE kurs || ' курс' END AS kurs_name,
       avg(s_all) AS avg_events
FROM user_logs WHERE num_week IS NOT NULL AND kurs IS NOT NULL GROUP BY num_week, kurs
"""

WEEKLY_ACTIVITY_BY_GRADE_SQL = f"""
SELECT num_week, namer_level AS grade, coalesce({_GRADE_NAME}, namer_level::VARCHAR) AS grade_name,
       avg(s_all) AS avg_events
FROM user_logs WHERE num_week IS NOT NULL AND namer_level IS NOT NULL GROUP BY num_week, namer_level
"""


def _build_funnel_sql(label_expr: str, label_col: str) -> str:
    stages = [
        (1, "Просмотры курса", "s_course_viewed"),
        (2, "Просмотры тестов", "s_q_attempt_viewed"),
        (3, "Отправка заданий", "s_a_submission_status_viewed"),
    ]
    return " UNION ALL ".join(
        f"""SELECT {label_expr} AS {label_col}, {stage_no} AS stage_no, '{stage}' AS stage, avg({counter}) AS value
            FROM user_logs WHERE {label_expr} IS NOT NULL GROUP BY 1"""
        for stage_no, stage, counter in stages
    )


FUNNEL_BY_LEVEL_SQL = _build_funnel_sql(_LEVEL_NAME, "level")

FUNNEL_BY_GRADE_SQL = f"""
SELECT *, 100 * value / nullif(first_value(value) OVER (PARTITION BY grade_name ORDER BY stage_no), 0) AS pct_initial
FROM ({_build_funnel_sql(_GRADE_NAME, "grade_name")})
"""

MELTED_METRICS_SQL = " UNION ALL ".join(
    f"""SELECT userid, courseid, num_week, CASE name_osno WHEN 1 THEN 'Бюджет' WHEN 2 THEN 'Контракт' END AS funding,
               '{metric}' AS metric, {metric} AS value
        FROM user_logs"""
    for metric in ("s_all_avg", "s_course_viewed_avg", "s_q_attempt_viewed_avg")
)

PLOTTED_VALUES_SQL = f"SELECT * FROM ({MELTED_METRICS_SQL}) WHERE funding IS NOT NULL AND isfinite(value)"

_OUTLIER_FLAGS_SQL = f"""
SELECT *, value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9 AS outlier
FROM ({PLOTTED_VALUES_SQL})
JOIN (SELECT funding, metric, n,
             {hazen_quantile(0.25)} AS q1, {hazen_quantile(0.5)} AS median, {hazen_quantile(0.75)} AS q3
      FROM (SELECT funding, metric, count(*) AS n, list(value ORDER BY value) AS sorted
            FROM ({PLOTTED_VALUES_SQL}) GROUP BY ALL)) USING (funding, metric)
"""

BOX_STATS_SQL = f"""
SELECT funding, metric, n, q1, median, q3, min(value) FILTER (NOT outlier) AS whisker_low,
       max(value) FILTER (NOT outlier) AS whisker_high, count(*) FILTER (outlier) AS outliers
FROM ({_OUTLIER_FLAGS_SQL}) GROUP BY ALL
"""

BOX_OUTLIERS_SQL = f"SELECT funding, metric, userid, courseid, num_week, value FROM ({_OUTLIER_FLAGS_SQL}) WHERE outlier"
