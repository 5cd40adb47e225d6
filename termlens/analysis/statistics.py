"""Correlations and hypothesis tests that quantify the patterns shown in the charts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    covar_pop,
    isnotnull,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_samp,
    when,
)

from termlens import codebooks
from termlens.charts.boxplot import METRICS
from termlens.charts.headcounts import department_size_vs_grade
from termlens.enrolments import summarize, valid_grade
from termlens.functions.numeric import clamp_non_negative, finite_or_null
from termlens.operators.ranking import with_running_totals
from termlens.operators.reshape import explode_records
from termlens.schemas import COUNTERS


def compute_activity_grade_correlation(logs: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations between each counter's per-enrolment total and the grade.

    Both are derived from a frequency table of enrolments by total and grade, whose cumulative counts give the
    exact ranks.
    """
    grade_cols = {grade: f"graded_{grade}" for grade in sorted(codebooks.GRADES)}
    frequencies = (
        summarize(logs)
        .unpivot(valid_grade().alias("grade"), list(COUNTERS), "metric", "total")
        .filter(isnotnull("grade") & isnotnull("total"))
        .groupBy("metric", "total")
        .agg(
            F.count("*").alias("tied"),
            F.sum("total").alias("mass"),
            *[
                count_if(col("grade") == grade).alias(name)
                for grade, name in grade_cols.items()
            ],
        )
    )
    ranked = with_running_totals(
        frequencies, ["metric"], ["total"], ["tied", "mass", *grade_cols.values()]
    )

    n = col("tied_total")
    grade_counts = {grade: col(f"{name}_total") for grade, name in grade_cols.items()}
    mean_grade = sum(grade * count for grade, count in grade_counts.items()) / n

    def centred_rank(count_below: Column, tie_count: Column) -> Column:
        return count_below + (tie_count - n) / 2

    centred_values = ranked.select(
        "metric",
        (col("total") - col("mass_total") / n).alias("x"),
        centred_rank(col("tied_before"), col("tied")).alias("x_rank"),
        explode_records(
            {
                "weight": col(name),
                "y": grade - mean_grade,
                "y_rank": centred_rank(
                    sum(grade_counts[lower] for lower in grade_cols if lower < grade),
                    grade_counts[grade],
                ),
            }
            for grade, name in grade_cols.items()
        ),
    )
    correlations = (
        centred_values.filter(col("weight") > 0)
        .groupBy("metric")
        .agg(
            F.sum("weight").alias("enrolments"),
            _centred_correlation("x", "y").alias("pearson"),
            _centred_correlation("x_rank", "y_rank").alias("spearman"),
        )
    )
    all_metrics = logs.sparkSession.range(1, numPartitions=1).select(
        explode_records({"metric": name} for name in COUNTERS)
    )
    return all_metrics.join(correlations, "metric", "left").fillna({"enrolments": 0})


def _has_variance(value: Column | str) -> Column:
    return F.min(value) < F.max(value)


def _centred_correlation(x: str, y: str) -> Column:
    """Build an aggregate for the correlation of two columns weighted by ``weight``. Their weighted means must be 0."""

    def moment(left_col: str, right_col: str) -> Column:
        return F.sum(col("weight") * col(left_col) * col(right_col))

    return when(
        _has_variance(x) & _has_variance(y),
        moment(x, y) / sqrt(moment(x, x) * moment(y, y)),
    )


def compute_department_size_grade_correlation(
    logs: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute the correlation and least-squares fit for the scatter chart of department size and mean grade."""
    size_col, grade_col = "num_students", "avg_grade"
    correlation = try_divide(
        covar_pop(size_col, grade_col), stddev_pop(size_col) * stddev_pop(grade_col)
    )
    return (
        department_size_vs_grade(logs, departments)
        .filter(isnotnull(grade_col))
        .agg(
            F.count("*").alias("departments"),
            when(_has_variance(size_col) & _has_variance(grade_col), correlation).alias(
                "correlation"
            ),
            when(_has_variance(size_col), regr_slope(grade_col, size_col)).alias(
                "slope"
            ),
            when(_has_variance(size_col), regr_intercept(grade_col, size_col)).alias(
                "intercept"
            ),
        )
    )


def run_funding_activity_test(logs: DataFrame) -> DataFrame:
    """Run Welch's t-test comparing state-funded and fee-paying students on each activity average.

    A student's weekly rows are not independent, so each observation is the mean per student and funding code.
    """

    def stable_mean(value: Column) -> Column:
        """Return the mean, exact for constant input so count-dependent rounding error is not mistaken for variance."""
        return when(_has_variance(value), avg(value)).otherwise(F.min(value))

    student_means = (
        logs.filter(isnotnull("userid") & col("name_osno").isin(*codebooks.FUNDING))
        .groupBy("userid", "name_osno")
        .agg(
            *[
                stable_mean(finite_or_null(col(metric))).alias(metric)
                for metric in METRICS
            ]
        )
    )

    def sample_stats(metric: str, funding_code: int) -> Column:
        value = when(col("name_osno") == funding_code, col(metric))
        squared_se = try_divide(
            var_samp(value) * _has_variance(value).cast("int"), F.count(value)
        )
        return struct(
            F.count(value).alias("n"),
            avg(value).alias("mean"),
            squared_se.alias("squared_error"),
        )

    group_stats = student_means.select(
        explode_records(
            {
                "metric": name,
                "state": sample_stats(name, codebooks.STATE_FUNDED),
                "fee": sample_stats(name, codebooks.FEE_PAYING),
            }
            for name in METRICS
        )
    )
    state, fee = col("state"), col("fee")
    squared_se = state["squared_error"] + fee["squared_error"]
    dof_denominator = sum(
        try_divide(group["squared_error"] ** 2, group["n"] - 1)
        for group in (state, fee)
    )
    return group_stats.select(
        "metric",
        state["n"].alias("n_state"),
        fee["n"].alias("n_fee"),
        state["mean"].alias("mean_state"),
        fee["mean"].alias("mean_fee"),
        try_divide(state["mean"] - fee["mean"], sqrt(squared_se)).alias("t_stat"),
        try_divide(squared_se**2, dof_denominator).alias("degrees_of_freedom"),
    )


def run_activity_mix_test(logs: DataFrame) -> DataFrame:
    """Run Kruskal-Wallis tests on each funnel stage's share of a student's activity, by level and by grade.

    Each observation aggregates a student's rows for one code. Exact ranks come from the cumulative counts of a
    frequency table of shares. The H statistic uses the ratio of between-group to total rank variance, so it needs
    no separate tie correction.
    """
    factors = {
        "level": ("leveled", codebooks.LEVELS),
        "grade": ("namer_level", codebooks.GRADES),
    }
    codes = sorted({code for _, codebook in factors.values() for code in codebook})
    stages = list(codebooks.FUNNEL_STAGES)
    total = sum(map(col, stages))
    factor_codes = explode_records(
        {"factor": factor, "code": when(col(column).isin(*codebook), col(column))}
        for factor, (column, codebook) in factors.items()
    )
    frequencies = (
        logs.select("userid", factor_codes, *stages)
        .filter(isnotnull("userid") & isnotnull("code"))
        .groupBy("factor", "code", "userid")
        .agg(*[F.sum(clamp_non_negative(stage)).alias(stage) for stage in stages])
        .filter(total > 0)
        .select(
            "factor",
            "code",
            explode_records(
                {"metric": stage, "share": col(stage) / total} for stage in stages
            ),
        )
        .groupBy("factor", "metric", "share")
        .agg(
            F.count("*").alias("tied"),
            *[count_if(col("code") == code).alias(f"with_{code}") for code in codes],
        )
    )

    weight = col("weight")
    centred_rank = col("tied_before") + (col("tied") - col("tied_total")) / 2
    group_stats = (
        with_running_totals(frequencies, ["factor", "metric"], ["share"], ["tied"])
        .select(
            "*",
            explode_records(
                {"code": code, "weight": col(f"with_{code}")} for code in codes
            ),
        )
        .filter(weight > 0)
        .groupBy("factor", "metric", "code")
        .agg(
            F.sum(weight).alias("observations"),
            (F.sum(weight * col("share")) / F.sum(weight)).alias("mean_share"),
            (F.sum(weight * centred_rank) / F.sum(weight)).alias("centred_rank"),
            F.sum(weight * centred_rank**2).alias("squares"),
        )
    )
    window = Window.partitionBy("factor", "metric")
    n = F.sum("observations").over(window)
    ss_between = F.sum(col("observations") * col("centred_rank") ** 2).over(window)
    h_stat = when(
        F.count("*").over(window) > 1,
        try_divide((n - 1) * ss_between, F.sum("squares").over(window)),
    )
    result_cols = {"mean_rank": col("centred_rank") + (n + 1) / 2, "h_stat": h_stat}
    return group_stats.withColumns(result_cols).drop("centred_rank", "squares")
