"""Student counts by semester and department."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, isnotnull, row_number

from termlens import directory
from termlens.functions.ordering import nulls_last_sort_key
from termlens.schemas import ENROLMENT_KEY


def students_per_semester(logs: DataFrame) -> DataFrame:
    """Count distinct students per semester."""
    student_count = count_distinct("userid").alias("num_students")
    return logs.filter(isnotnull("num_sem")).groupBy("num_sem").agg(student_count)


def students_per_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Count distinct students per department name; ``place`` ranks the counts in ascending order."""
    # An unpartitioned window is safe here: it has one row per department name, regardless of log size.
    rank_window = Window.orderBy("num_students", "name")
    return (
        logs.join(
            directory.get_all_names(departments).filter(isnotnull("name")), "depart"
        )
        .groupBy("name")
        .agg(count_distinct("userid").alias("num_students"))
        .withColumn("place", row_number().over(rank_window))
    )


def department_size_vs_grade(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute the student count and mean grade per department name, using each enrolment's earliest row."""
    # Pre-aggregate to the first week per department and grade so the slower struct comparison runs on few rows.
    earliest_records = (
        logs.groupBy(*ENROLMENT_KEY, "depart", "namer_level")
        .agg(F.min("num_week").alias("num_week"))
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.min(nulls_last_sort_key("num_week", "depart", "namer_level")).alias(
                "earliest"
            )
        )
        .select("userid", "earliest.depart", "earliest.namer_level")
    )
    return (
        earliest_records.join(
            directory.get_min_names(departments).filter(isnotnull("name")), "depart"
        )
        .groupBy("name")
        .agg(
            count_distinct("userid").alias("num_students"),
            avg("namer_level").alias("avg_grade"),
        )
    )
