"""DuckDB reference queries for the data quality checks."""

from termlens.duckdb_sql import HAS_ENROLMENT_KEY, hazen_quantile
from termlens.ingest.duckdb_sql import LOADED_DEPARTMENTS_SQL
from termlens.schemas import AVERAGES, COUNTERS, EVENT_KINDS, LOGS, WEEK_KEY

_RULES = {
    "null_id": f"NOT ({HAS_ENROLMENT_KEY})",
    "bad_week": "(num_week BETWEEN 1 AND 53) IS NOT TRUE",
    "null_counter": " OR ".join(f"{name} IS NULL" for name in COUNTERS),
    "negative_counter": " OR ".join(f"{name} < 0" for name in COUNTERS),
    "parts_exceed_total": "s_all < "
    + " + ".join(f"coalesce({name}, 0)::BIGINT" for name in EVENT_KINDS),
    "bad_average": " OR ".join(f"isfinite({name}) IS NOT TRUE" for name in AVERAGES),
    "bad_grade": "(namer_level BETWEEN 2 AND 5) IS NOT TRUE",
    "bad_funding": "(name_osno BETWEEN 1 AND 2) IS NOT TRUE",
    "bad_level": "(leveled BETWEEN 1 AND 4) IS NOT TRUE",
    "bad_year": "(kurs BETWEEN 1 AND 7) IS NOT TRUE",
    "unknown_department": "NOT EXISTS (SELECT 1 FROM departments WHERE id = depart)",
}

RULE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, count(*) AS failing_rows, (SELECT count(*) FROM user_logs) AS checked_rows
        FROM user_logs WHERE {failure_condition}"""
    for rule, failure_condition in _RULES.items()
)

KEY_VIOLATIONS_SQL = """
SELECT userid, courseid, num_week, count(*) AS row_count, count(DISTINCT l) AS versions,
       userid IS NULL OR courseid IS NULL OR num_week IS NULL AS null_key
FROM user_logs l GROUP BY userid, courseid, num_week HAVING row_count > 1 OR null_key
"""

_DEDUPE_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in LOGS.names if name not in WEEK_KEY
)

DEDUPED_LOGS_SQL = f"""
SELECT * FROM user_logs
QUALIFY row_number() OVER (PARTITION BY userid, courseid, num_week ORDER BY {_DEDUPE_ORDER}) = 1
"""

MISSING_WEEKS_SQL = f"""
SELECT userid, courseid, num_week + 1 AS from_week, next_week - 1 AS to_week, next_week - num_week - 1 AS missing_weeks
FROM (SELECT *, lead(num_week) OVER (PARTITION BY userid, courseid ORDER BY num_week) AS next_week
      FROM user_logs WHERE {HAS_ENROLMENT_KEY} AND num_week BETWEEN 1 AND 53)
WHERE next_week > num_week + 1
"""

DEPARTMENT_CODE_AUDIT_SQL = """
SELECT *, CASE WHEN directory_rows = 0 THEN 'unlisted' WHEN directory_rows > 1 THEN 'repeated'
               WHEN log_rows = 0 THEN 'unused' ELSE 'ok' END AS status
FROM (SELECT code AS department_id,
             (SELECT count(*) FROM departments WHERE id = code) AS directory_rows,
             (SELECT count(*) FROM user_logs WHERE depart = code) AS log_rows,
             (SELECT count(DISTINCT userid) FROM user_logs WHERE depart = code) AS students,
             (SELECT count(DISTINCT courseid) FROM user_logs WHERE depart = code) AS courses
      FROM (SELECT depart AS code FROM user_logs UNION SELECT id FROM departments) WHERE code IS NOT NULL)
"""

_NAME_LISTS = """
SELECT id, coalesce(string_agg(DISTINCT name, ', ' ORDER BY name), '') AS names, count(DISTINCT name) AS n
FROM {} WHERE id IS NOT NULL GROUP BY id
"""

DIRECTORY_CHANGES_SQL = f"""
SELECT coalesce(o.id, n.id) AS department_id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'dropped' ELSE 'renamed' END AS change,
       o.names AS old_names, n.names AS new_names,
       (SELECT count(*) FROM user_logs WHERE depart = coalesce(o.id, n.id)) AS log_rows
FROM ({_NAME_LISTS.format("departments")}) o
FULL JOIN ({_NAME_LISTS.format(f"({LOADED_DEPARTMENTS_SQL})")}) n ON o.id = n.id
WHERE o.names IS DISTINCT FROM n.names OR o.n <> n.n
"""

LOOKALIKE_DEPARTMENT_NAMES_SQL = r"""
SELECT name, log_rows, first_value(name) OVER (alike ORDER BY log_rows DESC, name) AS usual_name,
       count(*) OVER alike AS spellings
FROM (SELECT name, count(depart) AS log_rows
      FROM (SELECT DISTINCT * FROM departments WHERE id IS NOT NULL AND name IS NOT NULL)
      LEFT JOIN user_logs ON depart = id GROUP BY name)
WINDOW alike AS (PARTITION BY nfc_normalize(translate(upper(trim(regexp_replace(name, '[\s\pZ]+', ' ', 'g'))),
                                                      'ABCEHKMOPTXY', 'АВСЕНКМОРТХУ')))
QUALIFY spellings > 1
"""

PORTAL_AVERAGE_AUDIT_SQL = " UNION ALL ".join(f"""
    (WITH weeks AS (
        SELECT userid, courseid, num_week::BIGINT AS week,
               if(count(DISTINCT {counter}) = 1, min({counter}), NULL) AS amount,
               if(count(DISTINCT {average}) FILTER (isfinite({average})) = 1,
                  min({average}) FILTER (isfinite({average})), NULL) AS mean
        FROM user_logs WHERE {HAS_ENROLMENT_KEY} GROUP BY ALL
    ), histories AS (
        SELECT w.*, avg(b.amount) AS running, count(b.amount) = w.week - min(b.week) + 1 AS unbroken,
               min(b.mean) FILTER (b.week = w.week - 1) AS earlier
        FROM weeks w
        LEFT JOIN weeks b ON w.userid = b.userid AND w.courseid = b.courseid AND b.week BETWEEN 1 AND w.week
        GROUP BY w.userid, w.courseid, w.week, w.amount, w.mean
    )
    SELECT '{average}' AS metric, count(wrong) AS checked_weeks, count(*) FILTER (wrong) AS contradicted_weeks,
           count(*) - count(wrong) AS undecided_weeks
    FROM (SELECT CASE WHEN week IS NULL OR week NOT BETWEEN 1 AND 53 OR amount IS NULL OR mean IS NULL THEN NULL
                      WHEN abs(mean - running) <= 1e-4 THEN false
                      WHEN unbroken OR (earlier IS NOT NULL AND mean NOT BETWEEN least(amount, earlier) - 1e-4
                                                                         AND greatest(amount, earlier) + 1e-4)
                      THEN true END AS wrong
          FROM histories))
    """ for counter, average in zip(COUNTERS, AVERAGES))

UNUSUALLY_ACTIVE_STUDENTS_SQL = f"""
WITH students AS (
    SELECT userid, sum(s_all)::BIGINT AS total_events, avg(s_all) AS avg_events
    FROM user_logs WHERE userid IS NOT NULL AND s_all IS NOT NULL GROUP BY userid
), box AS (
    SELECT {hazen_quantile(0.25)} AS q1, {hazen_quantile(0.75)} AS q3
    FROM (SELECT count(*) AS n, list(avg_events ORDER BY avg_events) AS sorted FROM students)
)
SELECT * FROM (SELECT *, (SELECT q3 + 3 * (q3 - q1) FROM box) AS fence FROM students) WHERE avg_events > fence
"""
