"""Read and write an external database through any Spark connector, as an alternative to Parquet tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.sources.tables import Layout


@dataclass(frozen=True)
class ConnectorTable:
    """A table accessed through a Spark connector."""

    spark: SparkSession
    layout: Layout
    connector: str
    options: Mapping[str, str] = field(repr=False)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        columns = (
            F.lit(None).cast(column.dataType).alias(column.name)
            for column in self.layout.schema
        )
        self.spark.range(0).select(*columns).write.format(self.connector).options(
            **self.options
        ).mode("ignore").save()

    def read(self) -> DataFrame:
        """Read the table and cast it to the layout's schema."""
        return (
            self.spark.read.format(self.connector)
            .options(**self.options)
            .load()
            .to(self.layout.schema)
        )

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append `rows` in the table's column order. Empty input is skipped to avoid opening a connection."""
        rows = rows.select(*self.layout.schema.names).persist()
        try:
            if rows.count():
                rows.write.format(self.connector).options(**self.options).mode(
                    "append"
                ).save()
        finally:
            rows.unpersist()

    def has_load(self, load_id: str) -> bool:
        """Always return False, since loads are not tracked.

        A batch may therefore be written twice after a crash. The maintenance jobs remove these duplicates.
        """
        return False


@dataclass(frozen=True)
class ExternalWarehouse:
    """Curated tables in an external system. The `table_option` option is set to `table_prefix` plus the table name."""

    spark: SparkSession
    connector: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_option: str = "dbtable"
    table_prefix: str = ""

    def log(self, layout: Layout) -> ConnectorTable:
        """Return the connector table for `layout`."""
        options = {**self.options, self.table_option: self.table_prefix + layout.name}
        return ConnectorTable(self.spark, layout, self.connector, options)
