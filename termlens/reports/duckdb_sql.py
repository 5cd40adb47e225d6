"""DuckDB reference queries for the reports."""

_LOGS_WITH_DEPARTMENTS = "user_logs JOIN departments ON depart = id"

DEPARTMENT_COUNT_SQL = "SELECT count(DISTINCT depart) AS departments FROM user_logs"

COURSE_COUNT_SQL = "SELECT count(DISTINCT courseid) AS courses FROM user_logs"

COURSES_PER_DEPARTMENT_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY courses DESC, name NULLS LAST))::INT AS place
FROM (SELECT name, count(DISTINCT courseid) AS courses FROM {_LOGS_WITH_DEPARTMENTS} GROUP BY name)
"""

SHARED_COURSE_COUNT_SQL = """
SELECT count(*) FILTER (codes > 1) AS shared_courses
FROM (SELECT count(DISTINCT depart) AS codes FROM user_logs GROUP BY courseid)
"""

SHARED_COURSE_DEPARTMENTS_SQL = f"""
SELECT courseid, count(name) AS dep_count, string_agg(name, ', ' ORDER BY name) AS departments
FROM (SELECT DISTINCT courseid, name FROM {_LOGS_WITH_DEPARTMENTS}) GROUP BY courseid HAVING count(name) > 1
"""

MOST_SHARED_COURSE_GRADE_SQL = f"""
SELECT max(winner.courseid) AS courseid, max(dep_count) AS dep_count, avg(namer_level) AS avg_grade
FROM (SELECT * FROM ({SHARED_COURSE_DEPARTMENTS_SQL}) ORDER BY dep_count DESC, courseid NULLS LAST LIMIT 1) winner
LEFT JOIN user_logs USING (courseid)
"""

GRADE_LEADERS_SQL = f"""
SELECT category, name, count(DISTINCT userid) AS students
FROM {_LOGS_WITH_DEPARTMENTS} JOIN (VALUES (5, 'Отличники'), (2, 'Двоечники')) labels(namer_level, category) USING (namer_level)
GROUP BY category, name
QUALIFY row_number() OVER (PARTITION BY category ORDER BY students DESC, name NULLS LAST) = 1
"""

TOP_DEPARTMENT_FOR_GRADE_SQL = (
    f"SELECT name, students FROM ({GRADE_LEADERS_SQL}) WHERE category = 'Двоечники'"
)

STUDENTS_PER_GRADE_SQL = "SELECT namer_level AS grade, count(DISTINCT userid) AS students FROM user_logs GROUP BY ALL"

MOST_ACTIVE_STUDENT_SQL = """
SELECT userid, sum(s_all)::BIGINT AS total_events, avg(namer_level) FILTER (userid IS NOT NULL) AS avg_grade
FROM user_logs GROUP BY userid ORDER BY total_events DESC NULLS FIRST, userid NULLS LAST LIMIT 1
"""

WEEKLY_ACTIVITY_SQL = (
    "SELECT num_week, avg(s_all) AS avg_events FROM user_logs GROUP BY ALL"
)

PEAK_WEEK_SQL = f"""
SELECT num_week FROM ({WEEKLY_ACTIVITY_SQL}) ORDER BY avg_events DESC NULLS FIRST, num_week NULLS LAST LIMIT 1
"""

PEAK_WEEK_BY_FUNDING_SQL = f"""
SELECT name_osno, CASE name_osno WHEN 1 THEN 'бюджет' WHEN 2 THEN 'контракт' ELSE 'не указано' END AS funding,
       num_week, avg(s_all) AS avg_events, avg(s_course_viewed) AS avg_course_views,
       avg(s_q_attempt_viewed) AS avg_quiz_views
FROM user_logs JOIN ({PEAK_WEEK_SQL}) USING (num_week) GROUP BY ALL
"""
