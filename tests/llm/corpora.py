"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "size",
    "row",
    "identity",
    "kept",
    "copies",
    "score",
    "node",
    "chunks",
    "key",
    "ids",
    "_salt",
    "a.b c",
)
SYLLABLES = ("ba", "ne", "ko", "thu", "ré", "wa", "ph", "ez")


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(num_words))


def df_from_columns(**columns: pa.Array) -> DataFrame:
    return SparkSession.getActiveSession().createDataFrame(pa.table(columns))


def documents_df(*rows: tuple) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples, adding `CONFLICTING_COLUMNS`."""
    docs = df_from_columns(
        doc_id=pa.array([row[0] for row in rows], pa.int64()),
        text=pa.array([row[1] for row in rows], pa.string()),
        source=pa.array([(*row, "web")[2] for row in rows], pa.string()),
    )
    return with_conflicting_columns(docs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def run_sql_on_tables(statement: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))
