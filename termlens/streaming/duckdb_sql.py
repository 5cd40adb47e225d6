"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from termlens.duckdb_sql import HAS_ENROLMENT_KEY, MESSAGES_SQL, MIN_NAMES_SQL
from termlens.ingest.duckdb_sql import VALID_LINES_SQL
from termlens.plans.duckdb_sql import REBUILT_MART_SQL

INGESTED_LOGS_SQL = VALID_LINES_SQL

STORED_FEED_SQL = MESSAGES_SQL

LIVE_WEEKLY_ACTIVITY_SQL = """
SELECT num_week, count(*) AS log_rows, sum(s_all)::BIGINT AS events, avg(s_all) AS avg_events,
       count(DISTINCT userid) FILTER (s_all > 0) AS active_students
FROM user_logs GROUP BY ALL
"""

MART_TOTALS_SQL = f"""
SELECT student_id, course_id, total_events, avg_weekly_events, total_course_views, total_quiz_views,
       total_module_views, total_submissions, peak_activity_week, consistency_score
FROM ({REBUILT_MART_SQL})
"""

DEPARTMENT_HOURS_SQL = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, depart, name, count(*) AS messages,
       coalesce(sum(s_all), 0)::BIGINT AS events
FROM ({MESSAGES_SQL}) LEFT JOIN ({MIN_NAMES_SQL}) ON depart = id GROUP BY ALL
"""

INACTIVITY_ALERTS_SQL = f"""
SELECT userid, courseid, last_active_week, max(num_week) AS last_week,
       (count(DISTINCT num_week) FILTER (num_week > coalesce(last_active_week, 0)))::INT AS idle_weeks
FROM (SELECT *, max(if(s_all > 0, num_week, NULL)) OVER (PARTITION BY userid, courseid) AS last_active_week
      FROM user_logs WHERE {HAS_ENROLMENT_KEY} AND num_week BETWEEN 1 AND 53)
GROUP BY userid, courseid, last_active_week HAVING idle_weeks >= 3
"""
