"""Regression models that explain and predict grades from activity."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from termlens import codebooks
from termlens.enrolments import filter_calendar_rows, has_events, summarize, valid_grade
from termlens.functions.numeric import clamp_non_negative, log1p_count, sum_or_zero
from termlens.functions.weeks import week_set_size
from termlens.models.least_squares import fit_linear
from termlens.operators.reshape import explode_records
from termlens.schemas import COUNTERS, ENROLMENT_KEY, EVENT_KINDS
from termlens.sources.scratch import checkpointed

EARLY_WEEKS = 4


def _is_holdout() -> Column:
    """Return whether a row is in the holdout set: a fifth of the students, with all their enrolments."""
    return col("userid") % 5 == 0


def fit_grade_regression(logs: DataFrame) -> DataFrame:
    """Regress the grade on the log count of each event kind. Coefficients are null if the OLS fit is not unique."""
    graded = summarize(logs).filter(valid_grade().isNotNull())
    fit = fit_linear(
        graded.withColumns({kind: log1p_count(kind) for kind in EVENT_KINDS}),
        EVENT_KINDS,
        valid_grade(),
    )
    terms = explode_records(
        {
            "term": term,
            "coefficient": lit(coefficient if fit.unique else None).cast("double"),
            "enrolments": lit(fit.rows).cast("bigint"),
        }
        for term, coefficient in {"intercept": fit.intercept, **fit.slopes}.items()
    )
    return logs.sparkSession.range(1, numPartitions=1).select(terms)


def predict_final_grade(logs: DataFrame) -> DataFrame:
    """Predict a grade from 2 to 5 for each holdout or ungraded enrolment from its activity volume and regularity."""
    num_weeks = week_set_size(col("logged_weeks"))
    features = {
        **{f"log_{counter}": log1p_count(counter) for counter in COUNTERS},
        "log_events_squared": log1p_count("s_all") ** 2,
        "log_weeks": log1p_count(num_weeks),
        "active_share": clamp_non_negative(
            try_divide(week_set_size(col("active_weeks")), num_weeks)
        ),
    }
    enrolments = checkpointed(
        summarize(logs).select(
            *ENROLMENT_KEY,
            valid_grade().alias("grade"),
            clamp_non_negative("s_all").alias("total_events"),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    is_training = isnotnull("grade") & ~_is_holdout()
    # Centre the target on the scale's midpoint so that it is the default prediction without training data.
    midpoint = (codebooks.FAILING + codebooks.EXCELLENT) / 2
    fit = fit_linear(
        enrolments.filter(is_training), list(features), col("grade") - midpoint
    )
    predicted = least(
        greatest(midpoint + fit.predict(), lit(codebooks.FAILING)),
        lit(codebooks.EXCELLENT),
    )
    return (
        enrolments.filter(~is_training)
        .withColumn("predicted_grade", predicted)
        .drop(*features)
    )


def predict_failures(logs: DataFrame) -> DataFrame:
    """Return each holdout enrolment's actual outcome and failure probability, predicted from its first four weeks."""
    graded = _build_early_examples(logs).filter(isnotnull("failed"))
    probability = _fit_failure_model(graded.filter(~_is_holdout()))
    return (
        graded.filter(_is_holdout())
        .withColumn("fail_probability", probability)
        .drop("features")
    )


def predict_ungraded_failures(logs: DataFrame) -> DataFrame:
    """Train the `predict_failures` model on all graded enrolments and score the ungraded ones."""
    examples = _build_early_examples(logs)
    probability = _fit_failure_model(examples.filter(isnotnull("failed")))
    return (
        examples.filter(isnull("failed"))
        .withColumn("fail_probability", probability)
        .drop("failed", "features")
    )


def _build_early_examples(logs: DataFrame) -> DataFrame:
    labels = summarize(logs).select(
        *ENROLMENT_KEY, (valid_grade() == codebooks.FAILING).alias("failed")
    )
    return checkpointed(labels.join(_build_early_features(logs), list(ENROLMENT_KEY)))


def _fit_failure_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the failure probability as an expression over the ``features`` array."""
    training = examples.select(
        array_to_vector("features"), col("failed").cast("double")
    ).toDF("features", "label")
    failure_rate = training.agg(avg("label")).first()[0] or 0.0
    if failure_rate in (0.0, 1.0):
        return lit(failure_rate)
    # Light regularization keeps the coefficients finite when the classes are separable.
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training)
    terms = [
        weight * col("features")[index]
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_early_features(logs: DataFrame) -> DataFrame:
    """Compute ``early_events`` and a ``features`` array from each enrolment's first ``EARLY_WEEKS`` weeks only."""
    week_offset = col("num_week") - F.min("num_week").over(
        Window.partitionBy(*ENROLMENT_KEY)
    )
    features = array(
        *[log1p_count(F.sum(counter)) for counter in COUNTERS],
        *[
            log1p_count(F.sum(when(col("age") == week, col("s_all"))))
            for week in range(EARLY_WEEKS)
        ],
        count_if(has_events()),
    )
    return (
        filter_calendar_rows(logs)
        .groupBy(*ENROLMENT_KEY, "num_week")
        .agg(*[F.sum(counter).alias(counter) for counter in COUNTERS])
        .withColumn("age", week_offset)
        .filter(col("age") < EARLY_WEEKS)
        .groupBy(*ENROLMENT_KEY)
        .agg(sum_or_zero("s_all").alias("early_events"), features.alias("features"))
    )
