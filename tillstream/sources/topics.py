"""Sales message topics backed by Kafka or by a folder of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.numbering import add_row_index
from tillstream.schemas import MESSAGE_SCHEMA
from tillstream.session import get_shuffle_partitions
from tillstream.sources.files import (
    glob_relative_paths,
    join_path,
    make_folder,
    stream_files,
)

# The Kafka source limits batches by message count, so byte limits are converted using this size estimate.
TYPICAL_MESSAGE_BYTES = 512


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package; `options` are passed to that connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_stream(
        self, spark: SparkSession, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream the topic from the latest offsets. Offsets that are no longer available do not fail the job."""
        rate_limit = max_batch_bytes and {
            "maxOffsetsPerTrigger": str(
                max(1, max_batch_bytes // TYPICAL_MESSAGE_BYTES)
            )
        }
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            "minPartitions": str(get_shuffle_partitions(spark)),
            **(rate_limit or {}),
            **self.options,
        }
        records = spark.readStream.format("kafka").options(**options).load()
        return records.select(
            "key", "value", "topic", "partition", "offset", "timestamp"
        ).toDF(*MESSAGE_SCHEMA.names)

    def publish(self, messages: DataFrame) -> None:
        """Publish `message_key` and `message_value`, waiting for all in-sync replicas to acknowledge them."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }
        records = messages.select(
            F.col("message_key").alias("key"), F.col("message_value").alias("value")
        )
        records.write.format("kafka").mode("append").options(**options).save()


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic for archives, replays and deployments without a broker."""

    path: str
    name: str = "sales"
    partitions: int = 6

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return (
            spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def read_stream(
        self, spark: SparkSession, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream all existing messages, followed by new ones as they are published."""
        return stream_files(spark, self.path, MESSAGE_SCHEMA, max_batch_bytes)

    def publish(self, messages: DataFrame) -> None:
        """Append `message_key` and `message_value` in their current order. Concurrent writers are not supported.

        Keyed messages are hash-partitioned, null-key messages are distributed evenly, and offsets stay
        contiguous within each partition. There is no shuffle, so skewed keys add no extra cost.
        """
        spark = messages.sparkSession
        self._fix_partitions(spark)
        key, row_id = F.col("message_key"), F.col("row")
        partition = F.pmod(
            F.when(key.isNull(), row_id).otherwise(F.xxhash64(key)), self.partitions
        ).cast("int")
        records = messages.select(
            key, "message_value", F.monotonically_increasing_id().alias("row")
        )
        records = records.withColumn("kafka_partition", partition).sortWithinPartitions(
            "kafka_partition", row_id
        )
        with_task_id = records.drop("row").withColumn("task", F.spark_partition_id())
        with_row_index = add_row_index(
            with_task_id, "kafka_partition", "task", "number"
        )
        with_metadata = with_row_index.withColumns(
            {
                "topic": F.lit(self.name),
                "kafka_offset": F.lit(self.next_offsets(spark))[
                    F.col("kafka_partition")
                ]
                + F.col("number"),
                "kafka_timestamp": F.current_timestamp(),
            }
        )
        output_df = with_metadata.select(
            *MESSAGE_SCHEMA.names, F.col("kafka_partition").alias("partition")
        )
        output_df.write.mode("append").partitionBy("partition").parquet(self.path)

    def next_offsets(self, spark: SparkSession) -> list[int]:
        """Return the next offset to assign in each partition."""
        if not glob_relative_paths(spark, self.path, "[!_.]*"):
            return [0] * self.partitions
        topic_messages = self.read(spark).filter(F.col("topic") == self.name)
        end_offsets = dict(
            topic_messages.groupBy("kafka_partition")
            .agg(F.max("kafka_offset") + 1)
            .collect()
        )
        return [end_offsets.get(partition, 0) for partition in range(self.partitions)]

    def _fix_partitions(self, spark: SparkSession) -> None:
        """Record the partition count. Raise if it has changed, since that would remap existing keys."""
        marker_dir = join_path(self.path, "_partitions", self.name)
        if (recorded_counts := glob_relative_paths(spark, marker_dir, "*")) not in (
            [],
            [str(self.partitions)],
        ):
            raise ValueError(
                f"{self.path} has {recorded_counts[0]} partitions, not {self.partitions}"
            )
        make_folder(spark, join_path(marker_dir, str(self.partitions)))
