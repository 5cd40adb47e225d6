"""DuckDB reference queries for the feed merges."""

from termlens.duckdb_sql import HAS_ENROLMENT_KEY, LOG_COLUMNS

_VALID_KEY_MESSAGES_SQL = (
    f"SELECT * FROM log_feed WHERE {HAS_ENROLMENT_KEY} AND num_week IS NOT NULL"
)

INSERTED_WEEKS_SQL = f"""
SELECT * FROM ({_VALID_KEY_MESSAGES_SQL}) ANTI JOIN user_logs USING (userid, courseid, num_week)
QUALIFY row_number() OVER (PARTITION BY userid, courseid, num_week ORDER BY sent_at, message_id) = 1
"""

UPSERTED_LOGS_SQL = f"""
SELECT * FROM user_logs ANTI JOIN log_feed USING (userid, courseid, num_week)
UNION ALL
SELECT {LOG_COLUMNS} FROM ({_VALID_KEY_MESSAGES_SQL})
QUALIFY row_number() OVER (PARTITION BY userid, courseid, num_week ORDER BY sent_at DESC, message_id DESC) = 1
"""

CORRECTED_LOGS_SQL = """
SELECT l.* REPLACE (if(f.message_id IS NULL, l.namer_level, f.namer_level) AS namer_level,
                    if(f.message_id IS NULL, l.date_vatt, f.date_vatt) AS date_vatt)
FROM user_logs l
LEFT JOIN (SELECT * FROM log_feed
           QUALIFY row_number() OVER (PARTITION BY userid, courseid ORDER BY sent_at DESC, message_id DESC) = 1) f
       ON l.userid = f.userid AND l.courseid = f.courseid
"""

FEED_DAILY_SUMMARY_SQL = f"""
SELECT sent_at::DATE AS day, count(DISTINCT message_id) AS messages, count(*) - messages AS redeliveries,
       count(DISTINCT message_id) FILTER (NOT ({HAS_ENROLMENT_KEY} AND num_week IS NOT NULL)) AS keyless,
       count(DISTINCT message_id) FILTER (logged) AS restating, messages - keyless - restating AS new
FROM (SELECT *, EXISTS (SELECT 1 FROM user_logs l
                        WHERE l.userid = f.userid AND l.courseid = f.courseid AND l.num_week = f.num_week) AS logged
      FROM log_feed f)
GROUP BY day
"""
