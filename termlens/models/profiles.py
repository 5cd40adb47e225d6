"""K-means clustering of students by their weekly activity profiles.

A profile maps each calendar week to its share of a student's events; weeks without events are omitted.

The initial clusters are equal-sized groups of students ordered by mean activity week, and iterating can only
improve on them. This needs no seed and does not depend on partitioning, whereas MLlib's ``KMeans`` accepts no
initial centroids and samples its own per partition.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    transform_values,
    try_element_at,
    when,
)

from termlens.enrolments import has_events
from termlens.functions.labels import decode
from termlens.functions.weeks import LAST_WEEK, calendar_weeks, is_calendar_week
from termlens.operators.ranking import with_tiles

Profile = dict[int, float]
Centroids = dict[int, Profile]

# Round centroids so that Spark's floating-point summation order does not affect cluster assignments.
_CENTROID_DIGITS = 12
_PROFILE_TOLERANCE = 1e-7


def cluster_profiles(
    logs: DataFrame, num_clusters: int = 4, max_reassigned_share: float = 0.02
) -> DataFrame:
    """Return each active student's ``cluster_no`` and ``distance`` from that cluster's centroid.

    Iteration stops when at most ``max_reassigned_share`` of the students are closer to another centroid.
    """
    students = with_tiles(
        _build_profiles(logs), ["mean_week", "userid"], num_clusters, "start"
    )
    assignment = col("start") - 1
    means, _ = _compute_centroids(students, assignment, assignment)
    while means:
        centroids = _reseed_empty_clusters(students, means, num_clusters)
        next_assignment = _nearest_centroid(centroids)
        next_means, reassigned_share = _compute_centroids(
            students, next_assignment, assignment
        )
        if len(centroids) == len(means) and reassigned_share <= max_reassigned_share:
            break
        assignment, means = next_assignment, next_means

    distances = {
        cluster_no: _distance_to_centroid(means.get(cluster_no, {}))
        for cluster_no in range(num_clusters)
    }
    distance = decode(col("cluster_no"), distances).alias("distance")
    return students.withColumn("cluster_no", assignment).select(
        "userid", "cluster_no", distance
    )


def _build_profiles(logs: DataFrame) -> DataFrame:
    shares = transform_values("by_week", lambda _, events: events / col("total"))
    return (
        logs.filter(
            isnotnull("userid") & is_calendar_week(col("num_week")) & has_events()
        )
        .groupBy("userid", "num_week")
        .agg(F.sum("s_all").alias("events"))
        .groupBy("userid")
        .agg(
            map_from_entries(
                sort_array(collect_list(struct("num_week", "events")))
            ).alias("by_week"),
            (F.sum(col("num_week") * col("events")) / F.sum("events")).alias(
                "mean_week"
            ),
            F.sum("events").alias("total"),
        )
        .select("userid", "mean_week", shares.alias("profile"))
    )


def _centroid_to_array(centre: Profile) -> Column:
    """Convert a centroid to an array literal indexed by week."""
    return expr(
        "array("
        + ", ".join(f"{centre.get(week, 0.0)!r}D" for week in range(LAST_WEEK + 1))
        + ")"
    )


def _distance_to_centroid(centre: Profile) -> Column:
    shares = _centroid_to_array(centre)

    def add_squared_diff(acc: Column, week: Column) -> Column:
        return (
            acc
            + (coalesce(try_element_at("profile", week), lit(0.0)) - shares[week]) ** 2
        )

    return sqrt(aggregate(calendar_weeks(), lit(0.0), add_squared_diff))


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the cluster number of the nearest centroid.

    The squared distance is |centre|^2 - 2 dot(centre, profile) + |profile|^2. The last term is the same for all
    centroids, and the dot product needs only the student's active weeks.
    """

    def score_centroid(cluster_no: int, centre: Profile) -> Column:
        shares = _centroid_to_array(centre)
        score = aggregate(
            map_entries("profile"),
            lit(sum(share * share for share in centre.values()) / 2),
            lambda acc, entry: acc - entry["value"] * shares[entry["key"]],
        )
        return struct(score.alias("score"), lit(cluster_no).alias("cluster_no"))

    return array_min(
        array(*[score_centroid(i, centre) for i, centre in centroids.items()])
    )["cluster_no"]


def _compute_centroids(
    students: DataFrame, assignment: Column, prev_assignment: Column
) -> tuple[Centroids, float]:
    """Return the centroid of each non-empty cluster and the share of students reassigned since ``prev_assignment``.

    Collects one row per cluster and week. Each student's shares sum to 1, so their totals also give student counts.
    """
    weekly_totals = (
        students.select(
            assignment.alias("cluster_no"), prev_assignment.alias("previous"), "profile"
        )
        .select("cluster_no", "previous", explode("profile").alias("week", "share"))
        .groupBy("cluster_no", "week")
        .agg(
            F.sum("share"),
            F.sum(
                when(col("cluster_no") != col("previous"), col("share")).otherwise(0)
            ),
        )
        .collect()
    )
    sums = defaultdict(dict)
    for cluster_no, week, share, _ in sorted(weekly_totals):
        sums[cluster_no][week] = share
    sizes = {
        cluster_no: round(sum(shares.values())) for cluster_no, shares in sums.items()
    }
    means = {
        cluster_no: {
            week: round(share / sizes[cluster_no], _CENTROID_DIGITS)
            for week, share in shares.items()
        }
        for cluster_no, shares in sums.items()
    }
    return means, round(sum(reassigned for *_, reassigned in weekly_totals)) / max(
        sum(sizes.values()), 1
    )


def _reseed_empty_clusters(
    students: DataFrame, means: Centroids, num_clusters: int
) -> Centroids:
    """Reseed each empty cluster with the profile farthest from its nearest centroid, while distinct profiles remain."""
    centroids = dict(means)
    for cluster_no in sorted(set(range(num_clusters)) - set(means)):
        min_distance = array_min(array(*map(_distance_to_centroid, centroids.values())))
        farthest = (
            students.withColumn("gap", min_distance)
            .orderBy(desc("gap"), "userid")
            .first()
        )
        if farthest.gap <= _PROFILE_TOLERANCE:
            break
        centroids[cluster_no] = farthest.profile
    return centroids
