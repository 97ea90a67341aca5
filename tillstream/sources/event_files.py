"""Read and write directories of JSON Lines files with one event per line."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.messages import event_json
from tillstream.operators.numbering import add_row_index
from tillstream.sources.files import escape_glob


@dataclass(frozen=True)
class EventFiles:
    """Event files in a directory and its subdirectories."""

    folder: str

    def export(self, events_df: DataFrame) -> None:
        """Write events unchanged as JSON Lines. The directory must not already exist."""
        events_df.select(event_json()).write.text(self.folder)

    def list(self, spark: SparkSession) -> DataFrame:
        """List file URIs in a `file` column without opening the files."""
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(escape_glob(self.folder))
        )
        return files_df.select(F.col("_metadata.file_path").alias("file"))


def read_lines(spark: SparkSession, file_uris: Sequence[str]) -> DataFrame:
    """Read the non-blank lines of the given files as messages.

    Each file maps to a single-partition topic, with the line number as the offset and the modification time as the
    arrival timestamp. Identical lines therefore stay distinct, and message IDs do not depend on input splits.
    """
    lines_df = spark.read.text(
        [escape_glob(unquote(uri)) for uri in file_uris]
    ).selectExpr(
        "value",
        "_metadata.file_path AS topic",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_modification_time AS kafka_timestamp",
    )
    indexed_df = add_row_index(lines_df, "topic", "split_start", "kafka_offset").filter(
        F.trim("value") != ""
    )
    return indexed_df.selectExpr(
        "CAST(value AS binary) AS message_value",
        "topic",
        "0 AS kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
    )
