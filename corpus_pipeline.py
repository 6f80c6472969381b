"""Corpus preprocessing pipeline: language filtering, near-deduplication, substring deduplication and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage but
the last preserves its input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from playlog.llm.language_id import filter_known_languages, train_language_model
from playlog.llm.near_dedup import remove_near_duplicates
from playlog.llm.queries import packing_layout, read_documents
from playlog.llm.suffix_dedup import deduplicate_substrings
from playlog.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents and drop documents that clearly match no known language.

    Documents with null text or no letters are dropped. Classification uses only the text, so labels are optional.
    """
    return filter_known_languages(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Rows with a null id are dropped."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, drop empty documents and recompute ``n_chars`` if present."""
    deduped = deduplicate_substrings(docs).filter(col("text") != "")
    return (
        deduped.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in deduped.columns
        else deduped
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens from related documents into training sequences, returning one row per document chunk."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
