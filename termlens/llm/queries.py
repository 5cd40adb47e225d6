"""Queries that run the corpus operators on a data directory's ``documents`` table and return per-document results."""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from termlens.llm import piece_encoding
from termlens.llm.byte_bpe import ByteBpe
from termlens.llm.exact_dedup import get_comparison_bytes, group_exact_duplicates
from termlens.llm.language import fit_language_model, predict_language
from termlens.llm.licenses import scan_licenses
from termlens.llm.near_dedup import group_near_duplicates
from termlens.llm.packing import pack_documents
from termlens.llm.pii.model import built_in_model
from termlens.llm.pii.redaction import detect_pii
from termlens.llm.pii.rules import PII_KINDS
from termlens.llm.token_counts import count_tokens
from termlens.llm.vocabulary import Vocabulary
from termlens.sources.tables import read_as_stored

END_OF_DOCUMENT = 1

# One in every NUM_FOLDS documents is held out when training the language model.
NUM_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang`` and any additional columns."""
    return read_as_stored(spark, data_dir, "documents")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and flag the one to keep in each group."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", sha2(get_comparison_bytes("text"), 256)
    )
    groups = group_exact_duplicates(docs)
    return groups.select(
        "document.doc_id", "keep_id", "group_size", "kept", "document.text_sha256"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four fifths of the labelled documents."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)
    model = fit_language_model(docs.filter(~held_out), Vocabulary.load())
    predictions = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        predict_language("text", model).alias("language"),
    )
    return predictions.select(
        "doc_id", "held_out", col("language.lang").alias("lang_pred"), "language.score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a SHA-256 digest of the rule-based spans only."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return detect_pii(read_documents(spark, data_dir), built_in_model()).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def sentencepiece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count and the SHA-256 digest of the decoded text."""
    vocabulary = Vocabulary.load()
    decoded = piece_encoding.decode("ids", vocabulary)
    encoded = piece_encoding.encode(read_documents(spark, data_dir), vocabulary)
    return encoded.withColumns(
        {"n_tokens": size("ids").cast("bigint"), "decoded_sha256": sha2(decoded, 256)}
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(read_documents(spark, data_dir), Vocabulary.load())


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a CRC-32 of its token ids."""

    @arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("<u4")
        offsets = np.cumsum([0, *id_lists.value_lengths().to_pylist()])
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)],
            pa.int64(),
        )

    chunks = pack_documents(
        read_documents(spark, data_dir), ByteBpe.load(), END_OF_DOCUMENT
    )
    ids_crc32 = checksum("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", ids_crc32, "doc_tokens", "sequence_id", "offset"
    )
