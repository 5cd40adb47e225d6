"""Estimate course grading difficulty, controlling for student ability.

A grade is modelled as the overall mean plus a student effect plus a course effect, with a ridge penalty on
both. Given the course effects, each student's effect has a closed form. Substituting it leaves a symmetric,
diagonally dominant system in the course effects, which the conjugate gradient method solves in about a dozen
iterations. The matrix has one entry per pair of courses with a common student and is never materialized: a
matrix-vector product takes two joins with the enrolments. All vectors are DataFrames and only their dot
products are collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit

from termlens.enrolments import summarize, valid_grade
from termlens.operators.joins import join_lookup
from termlens.schemas import ENROLMENT_KEY
from termlens.sources.scratch import stored

_MAX_ITERATIONS = 500


def estimate_course_difficulty(
    logs: DataFrame, penalty: float = 5.0, tolerance: float = 1e-8
) -> DataFrame:
    """Return each course's raw mean grade and the ``adjusted_grade`` expected for an average student.

    Every adjusted grade is within ``tolerance`` of the exact solution.
    """
    grades = summarize(logs).select(*ENROLMENT_KEY, valid_grade().alias("grade"))
    graded = stored(grades.filter(isnotnull("grade")))
    mean = graded.agg(avg("grade")).first()[0]
    courses = _build_course_equations(graded, mean or 0.0, penalty)
    if mean is not None:
        courses = _solve_conjugate_gradient(
            stored(courses), graded.select(*ENROLMENT_KEY), penalty, tolerance
        )
    return courses.select("courseid", "enrolments", "avg_grade", "adjusted_grade")


def _build_course_equations(
    graded: DataFrame, mean: float, penalty: float
) -> DataFrame:
    """Build one row of the linear system per course, with all course effects initialized to zero.

    ``margin`` is the row's diagonal dominance margin: ``diagonal`` minus the absolute off-diagonal entries.
    The largest absolute ratio of ``residual`` to margin bounds the error of every unknown.
    """
    deviation = col("grade") - mean
    students = graded.groupBy("userid").agg(
        (1 / (count("*") + penalty)).alias("pull"),
        (F.sum(deviation) / (count("*") + penalty)).alias("strength"),
    )
    return (
        join_lookup(graded, students, ["userid"])
        .groupBy("courseid")
        .agg(
            count("*").alias("enrolments"),
            avg("grade").alias("avg_grade"),
            lit(mean).alias("adjusted_grade"),
            F.sum(deviation - col("strength")).alias("residual"),
            (count("*") + penalty - F.sum("pull")).alias("diagonal"),
            (penalty * (1 + F.sum("pull"))).alias("margin"),
        )
        .withColumn("direction", col("residual") / col("diagonal"))
    )


def _with_matrix_vector_product(
    courses: DataFrame, enrolments: DataFrame, penalty: float
) -> DataFrame:
    """Add ``product``: the system matrix multiplied by the ``direction`` vector."""
    students = (
        enrolments.join(courses.select("courseid", "direction"), "courseid")
        .groupBy("userid")
        .agg((F.sum("direction") / (count("*") + penalty)).alias("absorbed"))
    )
    totals = (
        join_lookup(enrolments, students, ["userid"])
        .groupBy("courseid")
        .agg(F.sum("absorbed").alias("absorbed"))
    )
    product = (col("enrolments") + penalty) * col("direction") - col("absorbed")
    return (
        courses.join(totals, "courseid").withColumn("product", product).drop("absorbed")
    )


def _solve_conjugate_gradient(
    courses: DataFrame, enrolments: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradient, computing each iteration's dot products in one aggregation."""
    residual, direction, product, diagonal = map(
        col, ("residual", "direction", "product", "diagonal")
    )
    aggregations = [
        F.max(F.abs(residual) / col("margin")).alias("error_bound"),
        F.sum(direction * product).alias("curvature"),
        F.sum(residual * residual / diagonal).alias("residual_norm"),
        F.sum(residual * product / diagonal).alias("mixed"),
        F.sum(product * product / diagonal).alias("product_norm"),
    ]
    for _ in range(_MAX_ITERATIONS):
        courses = stored(_with_matrix_vector_product(courses, enrolments, penalty))
        stats = courses.agg(*aggregations).collect()[0]
        if stats["error_bound"] <= tolerance:
            return courses

        alpha = stats["residual_norm"] / stats["curvature"]
        beta = (
            1
            - (2 * alpha * stats["mixed"] - alpha**2 * stats["product_norm"])
            / stats["residual_norm"]
        )
        next_residual = residual - alpha * product
        courses = courses.withColumns(
            {
                "adjusted_grade": col("adjusted_grade") + alpha * direction,
                "residual": next_residual,
                "direction": next_residual / diagonal + beta * direction,
            }
        )
    raise RuntimeError(
        f"course effects did not settle within {tolerance} in {_MAX_ITERATIONS} steps"
    )
