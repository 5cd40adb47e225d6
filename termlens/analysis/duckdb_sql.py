"""DuckDB SQL equivalents of the analysis queries."""

from termlens.charts.duckdb_sql import DEPARTMENT_SIZE_VS_GRADE_SQL
from termlens.duckdb_sql import ENROLMENTS_SQL, HAS_ENROLMENT_KEY
from termlens.schemas import COUNTERS

_WEEKS = f"""
SELECT userid, courseid, num_week, sum(s_all)::BIGINT AS events, coalesce(bool_or(s_all > 0), false) AS active
FROM user_logs WHERE {HAS_ENROLMENT_KEY} AND num_week IS NOT NULL GROUP BY ALL
"""
_CALENDAR_WEEKS = f"SELECT * FROM ({_WEEKS}) WHERE num_week BETWEEN 1 AND 53"

STUDENT_TERM_SUMMARY_SQL = f"""
SELECT userid, count(*) AS courses, avg(grade) AS avg_grade, count(*) FILTER (grade = 2) AS failed_courses,
       sum(coalesce(s_all, 0))::BIGINT AS total_events,
       (SELECT count(DISTINCT num_week) FROM ({_WEEKS}) w WHERE w.userid = e.userid AND active)::INT AS active_weeks,
       first(courseid ORDER BY coalesce(s_all, 0) DESC, courseid) AS top_course
FROM ({ENROLMENTS_SQL}) e GROUP BY userid
"""

CLASSMATE_CONSISTENCY_SQL = f"""
WITH counted AS (
    SELECT userid, courseid, count(*)::INT AS logged_weeks, (count(*) FILTER (active))::INT AS active_weeks
    FROM ({_WEEKS}) GROUP BY ALL
)
SELECT own.*, count(*) AS classmates, min(own.active_weeks / mate.logged_weeks) AS lowest_score,
       max(own.active_weeks / mate.logged_weeks) AS highest_score,
       avg(own.active_weeks / mate.logged_weeks) AS mean_score
FROM counted own JOIN counted mate ON own.courseid = mate.courseid WHERE own.active_weeks > 0 GROUP BY ALL
"""

ENROLMENT_HISTORY_SQL = f"""
WITH weekly AS (
    SELECT *, [depart, namer_level, name_osno, leveled] AS state FROM user_logs
    WHERE {HAS_ENROLMENT_KEY} AND num_week IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid, courseid, num_week
                               ORDER BY depart DESC NULLS FIRST, namer_level DESC NULLS FIRST,
                                        name_osno DESC NULLS FIRST, leveled DESC NULLS FIRST) = 1
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY userid, courseid ORDER BY num_week) AS changed
    FROM weekly
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY userid, courseid ORDER BY num_week))::INT AS period_no FROM marked
)
SELECT *, period_no = max(period_no) OVER (PARTITION BY userid, courseid) AS is_current
FROM (SELECT userid, courseid, period_no, min(num_week) AS from_week, max(num_week) AS to_week,
             depart, namer_level, name_osno, leveled
      FROM numbered GROUP BY ALL)
"""

INACTIVITY_STREAKS_SQL = f"""
SELECT userid, courseid, sum(weeks)::INT AS idle_weeks, count(*)::INT AS streaks, max(weeks)::INT AS longest_streak,
       first(start ORDER BY weeks DESC, start) AS from_week
FROM (SELECT userid, courseid, count(*) AS weeks, min(num_week) AS start
      FROM (SELECT *, num_week - row_number() OVER (PARTITION BY userid, courseid ORDER BY num_week) AS island
            FROM ({_CALENDAR_WEEKS}) WHERE NOT active)
      GROUP BY userid, courseid, island)
GROUP BY userid, courseid
"""

WEEKLY_ACTIVITY_MATRIX_SQL = f"""
SELECT userid, courseid, min(num_week)::INT AS first_week, max(num_week)::INT AS last_week,
       list(events ORDER BY num_week) AS weekly_events
FROM (SELECT userid, courseid, unnest(generate_series(min(num_week), max(num_week))) AS num_week
      FROM ({_CALENDAR_WEEKS}) GROUP BY userid, courseid)
LEFT JOIN ({_CALENDAR_WEEKS}) USING (userid, courseid, num_week) GROUP BY userid, courseid
"""

COURSE_ACTIVITY_RANKS_SQL = f"""
SELECT *, count(*) OVER class AS class_size, rank() OVER (class ORDER BY events DESC) AS place,
       (rank() OVER (class ORDER BY events) - 1) / count(*) OVER class AS share_below,
       events / nullif(avg(events) OVER class, 0) AS vs_course_mean
FROM (SELECT userid, courseid, coalesce(s_all, 0) AS events FROM ({ENROLMENTS_SQL}))
WINDOW class AS (PARTITION BY courseid)
"""

COURSE_WEEKLY_TREND_SQL = """
WITH weekly AS (
    SELECT courseid, num_week, coalesce(sum(s_all), 0)::BIGINT AS events,
           count(DISTINCT userid) FILTER (s_all > 0) AS active_students
    FROM user_logs WHERE courseid IS NOT NULL AND num_week BETWEEN 1 AND 53 GROUP BY ALL
)
SELECT w.*, w.events - max(past.events) FILTER (past.num_week = w.num_week - 1) AS events_change,
       avg(past.events) FILTER (past.num_week >= w.num_week - 2) AS moving_avg,
       sum(past.events)::BIGINT AS running_events
FROM weekly w JOIN weekly past ON past.courseid = w.courseid AND past.num_week <= w.num_week
GROUP BY w.courseid, w.num_week, w.events, w.active_students
"""

COURSE_RETENTION_SQL = f"""
SELECT courseid, week::INT AS num_week, count(*) AS enrolled, count(*) FILTER (by_then) AS started,
       count(*) FILTER (by_then AND from_then) AS retained, retained / nullif(started, 0) AS retention
FROM (SELECT courseid, week, userid, bool_or(active AND num_week <= week) AS by_then,
             bool_or(active AND num_week >= week) AS from_then
      FROM (SELECT courseid, unnest(generate_series(min(num_week), max(num_week))) AS week
            FROM ({_CALENDAR_WEEKS}) GROUP BY courseid)
      JOIN ({_CALENDAR_WEEKS}) USING (courseid) GROUP BY ALL)
GROUP BY courseid, week
"""

COURSE_OVERLAPS_SQL = f"""
WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY courseid) AS size
    FROM (SELECT DISTINCT userid, courseid FROM user_logs WHERE {HAS_ENROLMENT_KEY})
)
SELECT a.courseid AS course_a, b.courseid AS course_b, count(*) AS shared_students,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audience a JOIN audience b ON a.userid = b.userid AND a.courseid < b.courseid
GROUP BY a.courseid, b.courseid, a.size, b.size
"""

COURSE_BLOCKS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT unnest([course_a, course_b]) AS here, unnest([course_b, course_a]) AS there
    FROM ({COURSE_OVERLAPS_SQL}) WHERE jaccard >= 0.25
), reachable(courseid, other) AS (
    SELECT courseid, courseid FROM user_logs WHERE {HAS_ENROLMENT_KEY}
    UNION
    SELECT courseid, there FROM reachable JOIN links ON other = here
)
SELECT courseid, min(other) AS block_id, count(*) AS block_courses FROM reachable GROUP BY courseid
"""

ASSESSMENT_CLASHES_SQL = f"""
SELECT date_vatt, count(*) AS students, count(*) FILTER (n > 1) AS clashing_students, max(n) AS most_assessments
FROM (SELECT date_vatt, userid, count(DISTINCT courseid) AS n FROM user_logs
      WHERE {HAS_ENROLMENT_KEY} AND date_vatt IS NOT NULL GROUP BY ALL)
GROUP BY date_vatt
"""

CO_TEACHING_SQL = """
WITH teaches AS (SELECT DISTINCT courseid, name FROM user_logs JOIN departments ON depart = id)
SELECT a.name AS name_a, b.name AS name_b, count(DISTINCT a.courseid) AS shared_courses,
       count(DISTINCT userid) AS students
FROM teaches a JOIN teaches b ON a.courseid = b.courseid AND a.name < b.name
JOIN (SELECT DISTINCT courseid, userid FROM user_logs) l ON l.courseid = a.courseid
GROUP BY a.name, b.name
"""

ACTIVITY_ROLLUP_SQL = """
SELECT (3 - grouping(leveled) - grouping(kurs) - grouping(name_osno))::INT AS depth, leveled, kurs, name_osno,
       count(*) AS log_rows, count(DISTINCT userid) AS students, sum(s_all)::BIGINT AS events, avg(s_all) AS avg_events
FROM user_logs GROUP BY ROLLUP (leveled, kurs, name_osno) HAVING count(*) > 0
"""

ACTIVITY_AROUND_ASSESSMENT_SQL = """
SELECT (num_week - week(date_vatt))::INT AS week_offset, namer_level AS grade, count(*) AS log_rows,
       avg(s_all) AS avg_events, avg((s_all > 0)::INT) AS active_share
FROM user_logs
WHERE num_week BETWEEN 1 AND 53 AND date_vatt IS NOT NULL AND s_all IS NOT NULL AND namer_level BETWEEN 2 AND 5
GROUP BY ALL
"""

ACTIVITY_GRADE_CORRELATION_SQL = f"WITH enrolled AS ({ENROLMENTS_SQL}) " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS metric, count(*) AS enrolments,
           CASE WHEN min(x) < max(x) AND min(grade) < max(grade) THEN corr(x, grade) END AS pearson,
           CASE WHEN min(x) < max(x) AND min(grade) < max(grade) THEN corr(x_rank, grade_rank) END AS spearman
    FROM (SELECT {name} AS x, grade,
                 rank() OVER (ORDER BY {name}) + (count(*) OVER (PARTITION BY {name}) - 1) / 2 AS x_rank,
                 rank() OVER (ORDER BY grade) + (count(*) OVER (PARTITION BY grade) - 1) / 2 AS grade_rank
          FROM enrolled WHERE grade IS NOT NULL AND {name} IS NOT NULL)
    """ for name in COUNTERS
)

SIZE_GRADE_CORRELATION_SQL = f"""
SELECT count(*) AS departments,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM ({DEPARTMENT_SIZE_VS_GRADE_SQL}) points(name, x, y) WHERE y IS NOT NULL
"""

FUNDING_TEST_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS metric, n_state, n_fee, mean_state, mean_fee,
           CASE WHEN a + b > 0 THEN (mean_state - mean_fee) / sqrt(a + b) END AS t_stat,
           CASE WHEN a + b > 0 THEN (a + b) ^ 2 / (a ^ 2 / (n_state - 1) + b ^ 2 / (n_fee - 1)) END
               AS degrees_of_freedom
    FROM (SELECT count(state) AS n_state, count(fee) AS n_fee, avg(state) AS mean_state, avg(fee) AS mean_fee,
                 var_samp(state) / count(state) AS a, var_samp(fee) / count(fee) AS b
          FROM (SELECT avg({name}) FILTER (name_osno = 1) AS state, avg({name}) FILTER (name_osno = 2) AS fee
                FROM user_logs WHERE userid IS NOT NULL AND isfinite({name}) GROUP BY userid))
    """ for name in ("s_all_avg", "s_course_viewed_avg", "s_q_attempt_viewed_avg"))

ACTIVITY_MIX_TEST_SQL = """
WITH sums AS (
    SELECT factor, code, userid, sum(greatest(s_course_viewed, 0)) AS s_course_viewed,
           sum(greatest(s_q_attempt_viewed, 0)) AS s_q_attempt_viewed,
           sum(greatest(s_a_submission_status_viewed, 0)) AS s_a_submission_status_viewed
    FROM (SELECT 'level' AS factor, leveled AS code, * FROM user_logs WHERE leveled BETWEEN 1 AND 4
          UNION ALL SELECT 'grade', namer_level, * FROM user_logs WHERE namer_level BETWEEN 2 AND 5)
    WHERE userid IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT factor, metric, code, amount / sum(amount) OVER student AS share
    FROM (UNPIVOT sums ON COLUMNS('^s_') INTO NAME metric VALUE amount)
    WINDOW student AS (PARTITION BY factor, code, userid) QUALIFY sum(amount) OVER student > 0
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY factor, metric, share) AS tied,
           rank() OVER (PARTITION BY factor, metric ORDER BY share) AS first_rank,
           count(*) OVER (PARTITION BY factor, metric) AS n
    FROM shares
), by_code AS (
    SELECT factor, metric, code, n, count(*) AS observations, avg(share) AS mean_share,
           avg(first_rank + (tied - 1) / 2) AS mean_rank, sum(tied * tied - 1) AS ties
    FROM ranked GROUP BY ALL
)
SELECT factor, metric, code, observations, mean_share, mean_rank,
       CASE WHEN count(*) OVER test > 1
            THEN 12 / (n * (n + 1)) * sum(observations * (mean_rank - (n + 1) / 2) ^ 2) OVER test
                 / nullif(1 - sum(ties) OVER test / (n ^ 3 - n), 0) END AS h_stat
FROM by_code WINDOW test AS (PARTITION BY factor, metric)
"""
