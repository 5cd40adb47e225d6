"""Entry points that run each analysis on a directory of portal tables."""

from pyspark.sql import DataFrame, SparkSession

from termlens.analysis import breakdowns, courses, curriculum, engagement, statistics
from termlens.sources.tables import read_departments, read_logs


def student_term_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each student's term: course load, grades, failures, activity and most active course."""
    return engagement.compute_student_term_summary(read_logs(spark, data_dir))


def consistency_by_classmate_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how a consistency score varies when each classmate's logged weeks are used as the denominator."""
    return engagement.compute_consistency_by_classmate_weeks(read_logs(spark, data_dir))


def enrolment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each enrolment's department, grade, funding and level."""
    return engagement.build_enrolment_history(read_logs(spark, data_dir))


def inactivity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each student's longest streak of idle weeks in each course."""
    return engagement.compute_inactivity_streaks(read_logs(spark, data_dir))


def weekly_activity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrolment's weekly event counts as an array, for heat maps."""
    return engagement.build_weekly_activity_matrix(read_logs(spark, data_dir))


def course_activity_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students by activity within each course."""
    return courses.compute_activity_ranks(read_logs(spark, data_dir))


def course_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly events, active students, change, moving average and running total per course."""
    return courses.compute_weekly_trend(read_logs(spark, data_dir))


def course_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's retention curve."""
    return courses.retention(read_logs(spark, data_dir))


def course_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students shared by each pair of overlapping courses."""
    return curriculum.compute_course_overlaps(read_logs(spark, data_dir))


def course_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group courses into curriculum blocks using connected components of the student overlap graph."""
    return curriculum.compute_course_blocks(read_logs(spark, data_dir))


def assessment_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students with more than one assessment on each date."""
    return curriculum.count_assessment_clashes(read_logs(spark, data_dir))


def co_teaching_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of departments that co-teach courses, with their shared course and student counts."""
    return curriculum.find_co_teaching_pairs(
        read_logs(spark, data_dir), read_departments(spark, data_dir)
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up students and activity by level, year of study and funding, with subtotals and a grand total."""
    return breakdowns.compute_activity_rollup(read_logs(spark, data_dir))


def activity_around_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity in the weeks before and after an assessment."""
    return breakdowns.compute_activity_around_assessment(read_logs(spark, data_dir))


def activity_grade_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each activity metric and the final grade."""
    return statistics.compute_activity_grade_correlation(read_logs(spark, data_dir))


def department_size_grade_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between department size and mean grade."""
    return statistics.compute_department_size_grade_correlation(
        read_logs(spark, data_dir), read_departments(spark, data_dir)
    )


def funding_activity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether fee-paying students are less active than state-funded students."""
    return statistics.run_funding_activity_test(read_logs(spark, data_dir))


def activity_mix_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the mix of course views, quizzes and submissions differs by level or by grade."""
    return statistics.run_activity_mix_test(read_logs(spark, data_dir))
