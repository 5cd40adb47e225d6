"""Table schemas, key columns and groups of log columns shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_string_types(
    schema: StructType, columns: tuple[str, ...] | None = None
) -> StructType:
    """Return ``schema`` with ``columns`` (all columns by default) changed to ``StringType``."""
    string_cols = schema.names if columns is None else columns
    return _schema(
        **{
            field.name: StringType() if field.name in string_cols else field.dataType
            for field in schema
        }
    )


ENROLMENT_KEY = ("userid", "courseid")
WEEK_KEY = ("userid", "courseid", "num_week")
MART_KEY = ("student_id", "course_id")

# Course views, quiz views, module views and submissions; s_all counts events of every kind.
EVENT_KINDS = (
    "s_course_viewed",
    "s_q_attempt_viewed",
    "s_a_course_module_viewed",
    "s_a_submission_status_viewed",
)
COUNTERS = ("s_all", *EVENT_KINDS)
AVERAGES = tuple(f"{counter}_avg" for counter in COUNTERS)

LOGS = _schema(
    courseid=LongType(),
    userid=LongType(),
    num_week=IntegerType(),
    s_all=IntegerType(),
    s_all_avg=DoubleType(),
    s_course_viewed=IntegerType(),
    s_course_viewed_avg=DoubleType(),
    s_q_attempt_viewed=IntegerType(),
    s_q_attempt_viewed_avg=DoubleType(),
    s_a_course_module_viewed=IntegerType(),
    s_a_course_module_viewed_avg=DoubleType(),
    s_a_submission_status_viewed=IntegerType(),
    s_a_submission_status_viewed_avg=DoubleType(),
    namer_level=IntegerType(),  # grade, 2 (fail) to 5 (excellent)
    name_vatt=StringType(),  # assessment type
    depart=LongType(),  # teaching department
    name_osno=IntegerType(),  # funding type
    name_formopril=IntegerType(),  # form of study
    leveled=IntegerType(),  # education level
    num_sem=IntegerType(),  # semester
    kurs=IntegerType(),  # year of study
    date_vatt=DateType(),  # assessment date
)
LOOSE_LOGS = with_string_types(
    LOGS,
    (*AVERAGES, "namer_level", "name_osno", "name_formopril", "leveled", "date_vatt"),
)
STAGED_LOGS = with_string_types(LOGS)
FEED = StructType([*_schema(message_id=LongType(), sent_at=TimestampNTZType()), *LOGS])
DEPARTMENTS = _schema(id=LongType(), name=StringType())
CSV_LINES = _schema(file_id=LongType(), line_no=IntegerType(), line_text=StringType())
BAD_LINES = _schema(
    file=StringType(), line_no=LongType(), line_text=StringType(), problem=StringType()
)

MART = _schema(
    student_id=LongType(),
    course_id=LongType(),
    department_id=LongType(),
    department_name=StringType(),
    education_level=StringType(),
    education_base=StringType(),
    semester=IntegerType(),
    course_year=IntegerType(),
    final_grade=IntegerType(),
    total_events=LongType(),
    avg_weekly_events=DecimalType(10, 2),
    total_course_views=LongType(),
    total_quiz_views=LongType(),
    total_module_views=LongType(),
    total_submissions=LongType(),
    peak_activity_week=IntegerType(),
    consistency_score=DecimalType(5, 2),
    activity_category=StringType(),
    last_update=TimestampNTZType(),
)
MART_OVERFLOW = _schema(
    student_id=LongType(),
    course_id=LongType(),
    total_events=LongType(),
    weeks=IntegerType(),
    avg_weekly_events=DecimalType(21, 2),
)

# Maximum string length, in characters, accepted by the log and department directory tables.
MAX_TEXT_LENGTH = 255
