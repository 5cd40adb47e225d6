"""Tests comparing models with NumPy reference solutions and with simple baselines on held-out students."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, log1p, when

from termlens.duckdb_sql import ENROLMENTS_SQL, HAS_ENROLMENT_KEY
from termlens.models import forecast, grades, profiles, queries
from termlens.models.least_squares import fit_linear
from termlens.schemas import EVENT_KINDS
from termlens.sources.tables import read_logs
from tests.support import assert_same_rows, fetch_duckdb_rows, create_df, make_log_row

EARLY_EVENTS_SQL = f"""
SELECT userid, courseid, grade = 2, coalesce(sum(early.s_all), 0)
FROM (SELECT * FROM user_logs WHERE num_week BETWEEN 1 AND 53
      QUALIFY num_week < min(num_week) OVER (PARTITION BY userid, courseid) + 4) early
JOIN ({ENROLMENTS_SQL}) USING (userid, courseid) WHERE grade IS NOT NULL AND userid % 5 = 0 GROUP BY ALL
"""


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_regression_matches_numpy_least_squares(spark, data_dir):
    predictors = ", ".join(f"ln(1 + greatest({kind}, 0))" for kind in EVENT_KINDS)
    rows = fetch_duckdb_rows(
        f"SELECT 1, {predictors}, grade FROM ({ENROLMENTS_SQL}) WHERE grade IS NOT NULL",
        data_dir,
    )
    matrix = np.array(rows, dtype=float)
    coefficients = (
        np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])[0].tolist()
        if rows
        else [None] * 5
    )
    expected = [
        (term, value, len(rows))
        for term, value in zip(["intercept", *EVENT_KINDS], coefficients)
    ]
    assert_same_rows(queries.grade_regression(spark, data_dir), expected)


def test_regression_returns_null_coefficients_for_collinear_predictors(spark):
    rows = [
        make_log_row(
            n,
            1,
            6,
            namer_level=2 + n % 4,
            **dict(zip(EVENT_KINDS, (n, n, n % 7, n % 5))),
        )
        for n in range(40)
    ]
    assert_same_rows(
        grades.fit_grade_regression(create_df(spark, rows)).select(
            "coefficient", "enrolments"
        ),
        [(None, 40)] * 5,
    )


def test_regression_fits_low_variance_predictor(spark):
    counts = [(10_000 + n % 11, n % 7, n % 5, n % 3) for n in range(200)]
    labels = [2 + n * n % 13 % 4 for n in range(200)]
    rows = [
        make_log_row(
            n, 1, 6, namer_level=labels[n], **dict(zip(EVENT_KINDS, counts[n]))
        )
        for n in range(200)
    ]
    expected = np.linalg.lstsq(
        np.column_stack([np.ones(200), np.log1p(counts)]), labels
    )[0]
    assert [
        row.coefficient
        for row in grades.fit_grade_regression(create_df(spark, rows)).collect()
    ] == pytest.approx(expected)


def test_detects_constant_predictor_despite_accumulated_rounding_error(spark):
    df = spark.range(2_000_000, numPartitions=1).withColumn("constant", log1p(lit(1)))
    assert not fit_linear(df, ["constant"], col("id")).unique


def test_course_difficulty_matches_closed_form_solution(spark, data_dir):
    rows = fetch_duckdb_rows(
        f"SELECT userid, courseid, grade FROM ({ENROLMENTS_SQL}) WHERE grade IS NOT NULL",
        data_dir,
    )
    counts = Counter(
        key
        for student, course, _ in rows
        for key in (("student", student), ("course", course))
    )
    index = {key: i for i, key in enumerate(counts)}
    mean = sum(grade for *_, grade in rows) / max(len(rows), 1)
    normal_matrix = 5 * np.eye(len(index))
    residual_sums = np.zeros(len(index))
    for student, course, grade in rows:
        effect_indices = [index["student", student], index["course", course]]
        normal_matrix[np.ix_(effect_indices, effect_indices)] += 1
        residual_sums[effect_indices] += grade - mean
    effects = np.linalg.solve(normal_matrix, residual_sums)

    result = {
        ("course", row.courseid): row
        for row in queries.course_difficulty(spark, data_dir).collect()
    }
    assert result.keys() == {key for key in counts if key[0] == "course"}
    for key, row in result.items():
        assert row.enrolments == counts[key]
        assert row.avg_grade == pytest.approx(
            mean + residual_sums[index[key]] / counts[key]
        )
        assert row.adjusted_grade == pytest.approx(mean + effects[index[key]], abs=1e-8)


def test_clustering_converges_and_beats_equal_size_baseline(spark, data_dir):
    weekly_events = fetch_duckdb_rows(
        "SELECT userid, num_week, sum(s_all) FROM user_logs WHERE s_all > 0 AND num_week BETWEEN 1 AND 53 "
        "AND userid IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    rows = sorted(queries.cluster_activity_profiles(spark, data_dir).collect())
    student_index = {row.userid: i for i, row in enumerate(rows)}
    assert [row.userid for row in rows] == sorted(
        {student for student, *_ in weekly_events}
    )
    if not rows:
        return
    shares = np.zeros((len(rows), 53))
    for student, week, events in weekly_events:
        shares[student_index[student], week - 1] = events
    shares /= shares.sum(axis=1, keepdims=True)

    clusters = np.array([row.cluster_no for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    distances = np.stack(
        [
            np.linalg.norm(shares - shares[clusters == k].mean(axis=0), axis=1)
            for k in range(4)
        ],
        1,
    )
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    baseline_groups = np.array_split(
        shares[np.argsort(shares @ np.arange(53), kind="stable")], 4
    )
    assert np.sum(assigned_distances**2) <= sum(
        np.sum((group - group.mean(axis=0)) ** 2) for group in baseline_groups
    )


@pytest.mark.parametrize("patterns", [2, 4])
def test_rare_patterns_form_separate_clusters(spark, patterns):
    rows = [make_log_row(student, 1, 6, 3) for student in range(30)] + [
        make_log_row(-n, 1, 6 + n, 3) for n in range(1, patterns)
    ]
    result = profiles.cluster_profiles(create_df(spark, rows)).collect()
    assert len({row.cluster_no for row in result}) == patterns
    assert {row.distance for row in result} == {0.0}


def test_failure_model_scores_every_held_out_enrolment(spark, data_dir):
    rows = queries.predict_failing_enrolments(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], fetch_duckdb_rows(EARLY_EVENTS_SQL, data_dir)
    )
    assert all(0 <= row.fail_probability <= 1 for row in rows)


def test_failure_model_is_calibrated_and_meets_early_events_baseline_auc(
    spark, large_term_dir
):
    result = queries.predict_failing_enrolments(spark, large_term_dir).toPandas()
    assert (
        roc_auc(result.fail_probability, result.failed)
        >= roc_auc(-result.early_events, result.failed) - 0.01
    )
    assert result.fail_probability.mean() == pytest.approx(
        result.failed.mean(), abs=0.03
    )


def test_failure_probability_is_zero_when_training_set_has_no_failures(spark):
    logs = create_df(
        spark,
        [
            make_log_row(1, 1, 6, 9, namer_level=5),
            make_log_row(5, 1, 6, 2, namer_level=2),
        ],
    )
    assert_same_rows(grades.predict_failures(logs), [(5, 1, True, 2, 0.0)])


def test_ungraded_enrolments_are_scored_on_early_weeks_only(spark):
    graded = [
        make_log_row(n, 1, 6, n, namer_level=2 if n < 10 else 4) for n in range(40)
    ]
    late_starter = [
        make_log_row(100, 1, 6, 1, namer_level=None),
        make_log_row(100, 1, 10, 500, namer_level=None),
    ]
    other_ungraded = [
        make_log_row(101, 1, 20, 1, namer_level=0),
        make_log_row(102, 1, 6, 35, namer_level=None),
    ]
    predictions = grades.predict_ungraded_failures(
        create_df(spark, graded + late_starter + other_ungraded)
    )
    risk = dict(predictions.select("userid", "fail_probability").collect())
    assert risk.keys() == {100, 101, 102}
    assert risk[100] == risk[101] > 0.5 > risk[102]


def test_grade_predictions_ignore_held_out_grades(spark, data_dir):
    logs = read_logs(spark, data_dir)
    rows = grades.predict_final_grade(logs).collect()
    base_sql = (
        f"SELECT userid, courseid, grade, greatest(s_all, 0) FROM ({ENROLMENTS_SQL})"
    )
    expected = fetch_duckdb_rows(
        f"{base_sql} WHERE grade IS NULL OR userid % 5 = 0", data_dir
    )
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(2 <= row.predicted_grade <= 5 for row in rows)

    regraded_logs = logs.withColumn(
        "namer_level", when(col("userid") % 5 == 0, 2).otherwise(col("namer_level"))
    )
    regraded_predictions = grades.predict_final_grade(regraded_logs).select(
        "userid", "courseid", "predicted_grade"
    )
    assert_same_rows(
        regraded_predictions,
        [(row.userid, row.courseid, row.predicted_grade) for row in rows],
    )


def test_grade_predictions_beat_linear_baseline_on_total_events(spark, large_term_dir):
    train_sql = f"SELECT ln(1 + greatest(s_all, 0)), grade FROM ({ENROLMENTS_SQL}) WHERE grade > 0 AND userid % 5 <> 0"
    coefficients = np.polyfit(
        *np.array(fetch_duckdb_rows(train_sql, large_term_dir)).T, deg=1
    )
    result = queries.predict_final_grade(spark, large_term_dir).toPandas().dropna()
    baseline = np.polyval(coefficients, np.log1p(result.total_events))
    assert root_mean_square(result.predicted_grade - result.grade) < root_mean_square(
        baseline - result.grade
    )


def test_forecasts_have_no_future_data_leakage(spark, data_dir):
    logs = read_logs(spark, data_dir)
    rows = forecast.forecast_week(logs, 20).collect()
    expected_sql = f"""
        SELECT userid, courseid, greatest(sum(s_all) FILTER (num_week = 19), 0),
               CASE WHEN bool_or(num_week = 20) THEN greatest(sum(s_all) FILTER (num_week = 20), 0) END
        FROM user_logs WHERE {HAS_ENROLMENT_KEY} GROUP BY userid, courseid HAVING bool_or(num_week = 19)
    """
    assert_same_rows(
        [row[:4] for row in rows], fetch_duckdb_rows(expected_sql, data_dir)
    )
    assert all(0 <= row.forecast < np.inf for row in rows)

    past_only_df = forecast.forecast_week(logs.where("num_week < 20"), 20).select(
        "userid", "courseid", "forecast"
    )
    assert_same_rows(
        past_only_df, [(row.userid, row.courseid, row.forecast) for row in rows]
    )


@pytest.mark.parametrize("target_week", [12, 20])
def test_forecasts_beat_naive_last_week_baseline(spark, term_dir, target_week):
    result = (
        queries.forecast_weekly_activity(spark, term_dir, target_week)
        .toPandas()
        .dropna()
    )
    log_counts = pd.DataFrame(
        {
            name: np.log1p(result[name])
            for name in ("forecast", "last_events", "actual_events")
        }
    )
    errors = log_counts.sub(log_counts.actual_events, axis=0)
    assert root_mean_square(errors.forecast) < root_mean_square(errors.last_events)
