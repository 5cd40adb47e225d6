"""Relationships between courses that share students and between departments that share courses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    dense_rank,
    explode,
    floor,
    isnotnull,
    lit,
    posexplode,
    sequence,
    transform,
)

from termlens import directory
from termlens.enrolments import filter_valid_keys
from termlens.functions.numeric import single_bit
from termlens.operators.components import find_component_roots
from termlens.operators.joins import join_lookup
from termlens.operators.overlap import compute_set_overlaps, find_similarity_edges
from termlens.schemas import ENROLMENT_KEY
from termlens.sources.scratch import checkpointed, stored

_WORD_BITS = 64


def _get_course_memberships(logs: DataFrame) -> DataFrame:
    return checkpointed(
        filter_valid_keys(logs)
        .select("courseid", "userid")
        .distinct()
        .toDF("set_id", "member")
    )


def compute_course_overlaps(logs: DataFrame) -> DataFrame:
    """Return the shared student count and Jaccard similarity for each pair of courses with students in common."""
    return compute_set_overlaps(_get_course_memberships(logs)).toDF(
        "course_a", "course_b", "shared_students", "jaccard"
    )


def compute_course_blocks(logs: DataFrame, min_jaccard: float = 0.25) -> DataFrame:
    """Group courses into blocks: connected components over edges with Jaccard similarity >= ``min_jaccard``.

    Similarity is measured on the courses' student sets. A block's id is its smallest course id.
    """
    memberships = _get_course_memberships(logs)
    roots = find_component_roots(
        find_similarity_edges(memberships, min_jaccard), "set_a", "set_b"
    ).toDF("courseid", "block_id")
    block_sizes = roots.groupBy("block_id").agg((count("*") + 1).alias("block_courses"))
    return (
        memberships.select(col("set_id").alias("courseid"))
        .distinct()
        .join(roots, "courseid", "left")
        .withColumn("block_id", coalesce("block_id", "courseid"))
        .transform(join_lookup, block_sizes, ["block_id"], "left")
        .select(
            "courseid",
            "block_id",
            coalesce("block_courses", lit(1)).alias("block_courses"),
        )
    )


def count_assessment_clashes(logs: DataFrame) -> DataFrame:
    """Count the students assessed on each date and how many of them have assessments in multiple courses that day."""
    return (
        filter_valid_keys(logs)
        .filter(isnotnull("date_vatt"))
        .groupBy("date_vatt", "userid")
        .agg(count_distinct("courseid").alias("assessments"))
        .groupBy("date_vatt")
        .agg(
            count("*").alias("students"),
            count_if(col("assessments") > 1).alias("clashing_students"),
            F.max("assessments").alias("most_assessments"),
        )
    )


def find_co_teaching_pairs(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Return each pair of department names that share courses, with counts of those courses and their students.

    Each name's partners are encoded as a bitset and exploded into pairs only after courses and students have been
    counted. A course with n department names therefore produces n rows per student rather than n squared.
    """
    # The unpartitioned window covers only the department directory, so it does not grow with the logs.
    indexed_names = checkpointed(
        directory.get_all_names(departments)
        .filter(isnotnull("name"))
        .withColumn("number", dense_rank().over(Window.orderBy("name")) - 1)
    )
    partner_bitsets = stored(
        logs.filter(isnotnull("courseid"))
        .select("courseid", "depart")
        .distinct()
        .join(indexed_names, "depart")
        .groupBy("courseid")
        .agg(collect_set("number").alias("team"))
        .select("courseid", "team", explode("team").alias("number_a"))
        .select(
            "courseid",
            "number_a",
            posexplode(_build_bitset_above("team", col("number_a"))).alias(
                "word", "bits"
            ),
        )
        .filter(col("bits") != 0)
    )
    course_bitsets = partner_bitsets.drop("courseid").withColumn(
        "is_student", lit(False)
    )
    student_bitsets = (
        filter_valid_keys(logs)
        .select(*ENROLMENT_KEY)
        .distinct()
        .join(partner_bitsets, "courseid")
        .groupBy("userid", "number_a", "word")
        .agg(bit_or("bits").alias("bits"), lit(True).alias("is_student"))
        .drop("userid")
    )
    set_bits = F.filter(
        sequence(lit(0), lit(_WORD_BITS - 1)), lambda bit: bit_get("bits", bit) == 1
    )
    name_lookup = indexed_names.select("number", "name").distinct()
    return (
        course_bitsets.unionByName(student_bitsets)
        .groupBy("number_a", "word", "bits")
        .agg(
            count_if(~col("is_student")).alias("courses"),
            count_if("is_student").alias("students"),
        )
        .withColumn("bit", explode(set_bits))
        .groupBy("number_a", (col("word") * _WORD_BITS + col("bit")).alias("number_b"))
        .agg(
            F.sum("courses").alias("shared_courses"),
            F.sum("students").alias("students"),
        )
        .join(name_lookup.toDF("number_a", "name_a"), "number_a")
        .join(name_lookup.toDF("number_b", "name_b"), "number_b")
        .select("name_a", "name_b", "shared_courses", "students")
    )


def _build_bitset_above(array_col: str, threshold: Column) -> Column:
    """Encode the values in ``array_col`` greater than ``threshold`` as a bitset (an array of 64-bit words)."""

    def set_bit(word: Column, value: Column) -> Column:
        return word.bitwiseOR(single_bit(value % _WORD_BITS))

    def build_word(index: Column) -> Column:
        word_values = F.filter(
            array_col,
            lambda value: (value > threshold) & (floor(value / _WORD_BITS) == index),
        )
        return aggregate(word_values, lit(0).cast("bigint"), set_bit)

    return transform(
        sequence(lit(0), floor(array_max(array_col) / _WORD_BITS)), build_word
    )
