"""DataFrame helpers shared by the operators: input cleaning, splitting large groups and scratch storage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from playlog.operators.columns import select_with_aliases
from playlog.operators.skew import lookup_join
from playlog.session import overridden
from playlog.sources.scratch import materialize, new_scratch_path, temporary_results

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8 and replace nulls with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text`` for every row."""
    return select_with_aliases(
        documents, doc_id=col(id_column).cast("bigint"), text=sanitize_text(text_column)
    )


def deduplicate_by_id(df: DataFrame, id_column: str, order_by: Column) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest ``order_by`` value for each ID.

    Ties are broken by a hash of the whole row. If there are no duplicate IDs, only the IDs are shuffled.
    """
    df = df.filter(col(id_column).isNotNull())
    grouped = df.groupBy(col(id_column).alias("id"))
    if grouped.count().filter("count > 1").count() == 0:
        return df
    row_struct = struct("*")
    selected_row = max_by(
        row_struct, struct(order_by, xxhash64(row_struct.cast("string")))
    )
    return grouped.agg(selected_row.alias("row")).select("row.*")


def select_texts_by_id(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select one sanitized ``text`` per ``doc_id``."""
    return deduplicate_by_id(
        select_texts(documents, id_column, text_column), "doc_id", col("text")
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the corpus, so trial and full runs use the same plan."""
    return df.hint("merge")


def bounded_sample(
    df: DataFrame, id_column: str, n_rows: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` of ``n_rows`` rows by lowest ID hash. Tasks emit only a few times that many rows."""
    unit_hash = pmod(xxhash64(id_column, lit(seed)), lit(2**52)) / 2**52
    return (
        df.filter(unit_hash * n_rows < 2 * sample_size + 100)
        .orderBy(unit_hash)
        .limit(sample_size)
    )


def assign_group_partition(
    group_key: Column | str, member_key: Column | str, n_partitions: Column | str
) -> Column:
    """Return a deterministic salted key that assigns a member to one of its group's partitions."""
    return xxhash64(group_key, pmod(xxhash64(member_key), n_partitions))


def assign_blocks(
    df: DataFrame, group_key: str, member_key: str, row_size: Column, block_size: int
) -> DataFrame:
    """Split each group into ``n_blocks`` blocks of roughly ``block_size`` or less, and add each row's ``block``."""
    block_counts_df = df.groupBy(group_key).agg(
        ceil(F.sum(row_size) / block_size).alias("n_blocks")
    )
    joined_df = lookup_join(
        df, materialize(block_counts_df.filter("n_blocks > 1")), [group_key], "left"
    )
    return joined_df.fillna({"n_blocks": 1}).withColumn(
        "block", assign_group_partition(group_key, member_key, "n_blocks")
    )


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Keep a pipeline's peak disk usage close to that of its largest step.

    Inside the context, each step's shuffle files are deleted as soon as its table is written. The intermediate
    tables are deleted on exit. Yields a function that saves a result so that it outlives the context.
    """
    results_path = new_scratch_path(spark, "results")
    counter = count()

    def save_result(df: DataFrame) -> DataFrame:
        path = f"{results_path}/{next(counter)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with temporary_results(spark), overridden(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        yield save_result
