"""Run the full pipeline in one call: set up, ingest, generate insights and verify."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import sum_money
from tillstream.jobs.insights import refresh_insights
from tillstream.jobs.setup import DEFAULT_NAMESPACES, Namespaces, set_up_warehouse
from tillstream.operators.grouping import combine_single_rows
from tillstream.rules import DEFAULT_RULES, Rules
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.ingest import IngestJob
from tillstream.streaming.runner import StreamOptions


class IncompleteLoadError(Exception):
    """Raised when the loaded row count does not match the source message count."""


def run_end_to_end(
    spark: SparkSession,
    topic: FolderTopic,
    warehouse_dir: str,
    checkpoint_dir: str,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update the warehouse from `topic`, which must be its only source, and return `load_totals`."""
    warehouse = set_up_warehouse(spark, warehouse_dir, namespaces)
    IngestJob(
        topic, warehouse, StreamOptions(checkpoint_dir, trigger_interval=None), rules
    ).run(spark)
    refresh_insights(
        spark.table(f"{namespaces.marts}.anomaly_events"),
        warehouse.insights,
        rules=rules,
    )

    sent_count = topic.read(spark).count()
    row_count = warehouse.read_loaded().count()
    if sent_count != row_count:
        raise IncompleteLoadError(
            f"{topic.path} has {sent_count} messages, but facts and errors have {row_count} rows"
        )
    return load_totals(spark, namespaces)


def load_totals(
    spark: SparkSession, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Return a single row with the totals of each pipeline stage, queried through the catalog."""
    curated = namespaces.curated
    marts = namespaces.marts

    def count_rows(table_name: str, alias: str) -> DataFrame:
        return spark.table(table_name).agg(F.count("*").alias(alias))

    return combine_single_rows(
        count_rows(f"{curated}.fact_events", "fact_rows"),
        count_rows(f"{curated}.error_events", "error_rows"),
        spark.table(f"{marts}.sales_trends").agg(
            F.zeroifnull(F.sum("order_count")).alias("metric_orders"),
            F.zeroifnull(sum_money("gross_sales")).alias("metric_sales"),
        ),
        count_rows(f"{marts}.anomaly_events", "anomaly_rows"),
        count_rows(f"{curated}.anomaly_insights", "insight_rows"),
    )
