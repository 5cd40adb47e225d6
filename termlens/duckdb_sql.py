"""SQL fragments shared by the ``duckdb_sql`` modules.

Those modules define a DuckDB reference implementation of each query, over views named after the portal's tables.
They favour readability over scalability, and the tests compare Spark's results against them.
"""

from termlens.schemas import COUNTERS, LOGS

LOG_COLUMNS = ", ".join(LOGS.names)

HAS_ENROLMENT_KEY = "userid IS NOT NULL AND courseid IS NOT NULL"

LATEST_FIRST = """
num_week DESC NULLS FIRST, depart DESC NULLS FIRST, num_sem DESC NULLS FIRST, kurs DESC NULLS FIRST,
namer_level DESC NULLS FIRST
"""

MESSAGES_SQL = "SELECT DISTINCT * FROM log_feed"

MIN_NAMES_SQL = "SELECT id, min(name) AS name FROM departments GROUP BY id"


def hazen_quantile(p: float) -> str:
    """Build a SQL expression for Hazen quantile ``p`` of the list column ``sorted``, which has ``n`` values."""
    position = f"least(greatest(n * {p}::DOUBLE + 0.5, 1), n)"
    lower = f"sorted[floor({position})::BIGINT]"
    upper = f"sorted[ceil({position})::BIGINT]"
    return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"


def latest_rows_sql(table: str) -> str:
    """Build a query for each enrolment's latest row in ``table``, which determines its department and grade."""
    return f"""
    SELECT * FROM {table} WHERE {HAS_ENROLMENT_KEY}
    QUALIFY row_number() OVER (PARTITION BY userid, courseid ORDER BY {LATEST_FIRST}) = 1
    """


ENROLMENTS_SQL = f"""
SELECT totals.*, latest.depart, latest.namer_level AS final_grade,
       CASE WHEN latest.namer_level BETWEEN 2 AND 5 THEN latest.namer_level END AS grade
FROM (SELECT userid, courseid, coalesce(bool_or(s_all > 0), false) AS ever_active,
             {", ".join(f"sum({name})::BIGINT AS {name}" for name in COUNTERS)}
      FROM user_logs GROUP BY userid, courseid) totals
JOIN ({latest_rows_sql("user_logs")}) latest USING (userid, courseid)
"""
