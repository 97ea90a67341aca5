"""Access to the tables in a data folder, each stored at `<folder>/<name>.parquet`."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.sources.files import join_path
from tillstream.sources.tables import Layout, LogTable, ServingTable
from tillstream.sources.topics import FolderTopic
from tillstream.sources.workspace import create_scratch_folder

FACTS = Layout(
    "fact_events", schemas.STORED_EVENT_SCHEMA, "event_date", "event_timestamp"
)
# Rejected events often lack a parseable timestamp, so errors are partitioned by ingestion date.
ERRORS = Layout(
    "error_events", schemas.STORED_EVENT_SCHEMA, "ingestion_date", "ingestion_timestamp"
)
METRICS = Layout(
    "metric_updates", schemas.METRIC_UPDATE_SCHEMA, "metric_date", "window_start"
)
INSIGHTS = Layout(
    "anomaly_insights", schemas.INSIGHT_SCHEMA, "generated_date", "generated_at"
)
CURATED = (FACTS, ERRORS, METRICS, INSIGHTS)


@dataclass(frozen=True)
class Warehouse:
    """The curated output tables and any raw inputs stored in the same folder.

    `namespace` is the optional catalog database in which the curated tables are registered.
    """

    spark: SparkSession
    folder: str
    namespace: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Self:
        """Create an empty temporary warehouse that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, label))

    def working_copy(self, *layouts: Layout) -> Self:
        """Copy the given tables into a temporary warehouse for trial runs of a job."""
        copy = self.fresh(self.spark, "copy")
        for layout in layouts:
            copy.log(layout).append(self.log(layout).read())
        return copy

    @property
    def facts(self) -> LogTable:
        """Events that passed the quality rules."""
        return self.log(FACTS)

    @property
    def errors(self) -> LogTable:
        """Events that failed the quality rules."""
        return self.log(ERRORS)

    @property
    def metrics(self) -> LogTable:
        """The full version history of the one-minute metrics."""
        return self.log(METRICS)

    @property
    def insights(self) -> LogTable:
        """Anomalies with their risk scores and explanations."""
        return self.log(INSIGHTS)

    @property
    def topic(self) -> FolderTopic:
        """The archived topic."""
        return FolderTopic(self.path_of("sale_messages"))

    def log(self, layout: Layout) -> LogTable:
        """Return the append-only table for `layout`."""
        catalog_name = (
            f"{self.namespace}.{layout.name}"
            if self.namespace and layout in CURATED
            else None
        )
        return LogTable(self.spark, self.path_of(layout.name), layout, catalog_name)

    def serving(self, layout: Layout) -> ServingTable:
        """Return the serving table for `layout`, which holds the current version of each row."""
        return ServingTable(self.spark, self.path_of(layout.name), layout)

    def path_of(self, name: str) -> str:
        """Return the storage path of the named table."""
        return join_path(self.folder, f"{name}.parquet")

    def read_loaded(self) -> DataFrame:
        """Return the union of facts and errors, with each row's source table in `stored_in`."""
        facts = self.facts.read().withColumn("stored_in", F.lit("facts"))
        return facts.union(self.errors.read().withColumn("stored_in", F.lit("errors")))

    def read_events(self) -> DataFrame:
        """Read the raw events as emitted by their producers."""
        return self.spark.read.schema(schemas.SALE_EVENT_SCHEMA).parquet(
            self.path_of("sale_events")
        )

    def read_messages(self) -> DataFrame:
        """Read all messages from the archived topic."""
        return self.topic.read(self.spark)

    def read_reviews(self) -> DataFrame:
        """Read the analysts' order reviews."""
        return self.spark.read.schema(schemas.ORDER_REVIEW_SCHEMA).parquet(
            self.path_of("order_reviews")
        )
