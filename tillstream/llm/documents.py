"""Shared helpers for document tables, which have an integer `doc_id` column and a `text` column."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column
from tillstream.llm.arrays import SLICE_BYTES
from tillstream.operators.lookups import join_lookup
from tillstream.session import session_settings
from tillstream.sources.workspace import materialize

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20
# Slightly below SLICE_BYTES, so that a batch is not split into a full slice and a tiny remainder.
ARROW_SLICE_BATCH_BYTES = SLICE_BYTES * 15 // 16


def document_id() -> Column:
    """Return `doc_id` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def document_key() -> Column:
    """Build a compact document join key that works even when ids are null or shared by different texts."""
    return F.struct(
        document_id(), F.xxhash64(text_or_empty()).alias("text_hash")
    ).alias("identity")


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked as `kept` in `decisions`, which must have an `identity` row for each.

    Rows with the same id and text are deduplicated. Only dropped and duplicate keys are joined, so the texts
    are not shuffled when there are few of those. All columns are preserved, regardless of their names.
    """
    decisions_by_key = decisions.groupBy("identity").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged_keys = materialize(
        decisions_by_key.filter(~F.col("kept") | (F.col("rows") > 1)).drop("rows"),
        "exceptions",
    )
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    filtered = join_lookup(
        keyed_docs, flagged_keys.select("identity"), ["identity"], "anti"
    )
    duplicate_keys = flagged_keys.filter("kept").select("identity")
    if not duplicate_keys.isEmpty():
        filtered = filtered.union(
            join_lookup(
                keyed_docs, duplicate_keys, ["identity"], "semi"
            ).dropDuplicates(["identity"])
        )
    return filtered.select("row.*")


def limit_arrow_batch_size(
    spark: SparkSession, max_bytes: int = ARROW_BATCH_BYTES
) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python workers to about `max_bytes` for jobs run inside this context.

    Spark's default text batches are many times larger, and the JVM and Python both hold several copies of each.
    """
    return session_settings(spark, {ARROW_BATCH_BYTES_CONF: str(max_bytes)})


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to `ARROW_SLICE_BATCH_BYTES`, unless one is already configured.

    Use this for lazy results: Spark reads the setting at execution time, after any context manager has exited.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(ARROW_SLICE_BATCH_BYTES))


def uniform(*seeds: ColumnOrName) -> Column:
    """Hash `seeds` to a pseudorandom number in [0, 1) that is deterministic across retries and reruns."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)
