"""Preprocessing pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the input columns. Null text is treated as empty, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from termlens.llm.byte_bpe import ByteBpe
from termlens.llm.exact_dedup import drop_exact_duplicates
from termlens.llm.language import drop_unidentified, fit_language_model
from termlens.llm.near_dedup import drop_near_duplicates
from termlens.llm.packing import pack_documents
from termlens.llm.pii.model import built_in_model
from termlens.llm.pii.redaction import redact
from termlens.llm.queries import END_OF_DOCUMENT, read_documents
from termlens.llm.vocabulary import Vocabulary
from termlens.sources.scratch import stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on rows with a ``lang``, then drop documents with no letters or no known language."""
    return drop_unidentified(
        docs, fit_language_model(docs, Vocabulary.load()), min_familiarity=0.5
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest document, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags without dropping rows, and recompute ``n_chars`` if present."""
    redacted = redact(docs, built_in_model())
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents into sequences of at most 2048 tokens, returning the chunks with their ids."""
    return pack_documents(docs, ByteBpe.load(), END_OF_DOCUMENT)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result as Parquet to shared scratch space."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
