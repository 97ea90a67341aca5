"""CLI command handlers: thin wrappers that translate parsed arguments into library calls."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.cli import options
from tillstream.cli.options import (
    UsageError,
    build_rules,
    build_stream_options,
    build_topic,
    utc_time,
    build_warehouse,
)
from tillstream.jobs import maintenance
from tillstream.jobs.backfill import backfill_event_files
from tillstream.jobs.compaction import TARGET_FILE_BYTES, compact_closed_partitions
from tillstream.jobs.customer_sketches import CUSTOMER_SKETCHES, store_customer_sketches
from tillstream.jobs.daily_sales import DAILY_SALES, merge_daily_sales
from tillstream.jobs.end_to_end import run_end_to_end
from tillstream.jobs.insights import (
    DEFAULT_LIMIT,
    explain_stored_anomalies,
    rescore_insights,
)
from tillstream.jobs.repair import repair_warehouse
from tillstream.jobs.setup import list_objects, load_once, set_up_warehouse
from tillstream.learning.fraud import train_fraud_model, score_orders
from tillstream.operators.messages import serialize_events
from tillstream.operators.monitoring import filter_alerting_periods
from tillstream.operators.sketches import unique_customers
from tillstream.plans.index import discover_plans
from tillstream.rules import LIVE_ALERT_LIMITS, AlertLimits
from tillstream.schemas import ORDER_REVIEW_SCHEMA, SALE_EVENT_SCHEMA
from tillstream.sources.event_files import EventFiles
from tillstream.sources.topics import FolderTopic
from tillstream.sources.warehouse import CURATED, Warehouse
from tillstream.streaming import serving
from tillstream.streaming.bursts import ORDER_SLOTS, current_bursts, start_order_bursts
from tillstream.streaming.dedupe import UNIQUE_EVENTS, start_dedupe
from tillstream.streaming.ingest import IngestJob
from tillstream.streaming.insights import start_insights
from tillstream.streaming.runner import await_all

Command = Callable[[SparkSession, Namespace], None]
OptionGroup = Callable[[ArgumentParser], Any]

COMMANDS: dict[str, tuple[Command, tuple[OptionGroup, ...]]] = {}


def _register_command(
    name: str, *option_groups: OptionGroup
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, option_groups)
        return handler

    return register


def _option(flag: str, **kwargs: Any) -> OptionGroup:
    return lambda parser: parser.add_argument(flag, **kwargs)


_EVENTS_OPTION = _option(
    "--events", required=True, help="a Parquet table of raw events"
)
_TARGET_OPTION = _option(
    "--target", required=True, help="a new folder for the rewritten tables"
)
_TOPIC_STREAM_OPTIONS = (options.add_topic, options.add_warehouse, options.add_stream)
_TABLE_STREAM_OPTIONS = (options.add_warehouse, options.add_stream)
_LIVE_VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "alerts": lambda warehouse: filter_alerting_periods(
        warehouse.serving(serving.QUALITY_PERIODS).read()
    ),
    "bursts": current_bursts,
    "unique-customers": lambda warehouse: unique_customers(
        warehouse.serving(CUSTOMER_SKETCHES).read()
    ),
}


@_register_command(
    "ingest",
    options.add_topic,
    options.add_sink,
    options.add_stream,
    options.add_rules,
    _option(
        "--coarse",
        action="store_true",
        help="coarse reasons, less cleaning and no lineage",
    ),
    _option(
        "--max-clock-lead",
        type=options.minutes,
        metavar="MINUTES",
        help="later-dated events skip the metrics",
    ),
    _option(
        "--max-batch-bytes",
        type=int,
        help="commit a backlog of facts and errors in steps (default: in one)",
    ),
)
def _ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest facts, errors and per-minute metrics from a topic. Without a sink, only print the metrics."""
    job = IngestJob(
        source=build_topic(arguments),
        sink=options.build_sink(spark, arguments),
        options=build_stream_options(arguments),
        rules=build_rules(arguments),
        coarse=arguments.coarse,
        max_clock_lead=arguments.max_clock_lead,
        max_batch_bytes=arguments.max_batch_bytes,
    )
    job.run(spark)


@_register_command("publish", _EVENTS_OPTION, options.add_topic)
def _publish(spark: SparkSession, arguments: Namespace) -> None:
    """Publish a table of events as JSON messages keyed by order."""
    build_topic(arguments).publish(
        serialize_events(spark.read.schema(SALE_EVENT_SCHEMA).parquet(arguments.events))
    )


@_register_command(
    "backfill",
    _option("--files", required=True, help="a folder of JSON-lines files"),
    options.add_warehouse,
    options.add_rules,
)
def _backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill facts and errors from event files that have not been loaded yet."""
    warehouse = build_warehouse(spark, arguments)
    backfill_event_files(EventFiles(arguments.files), warehouse, build_rules(arguments))


@_register_command(
    "setup",
    options.add_warehouse,
    _option("--load-from", help="a folder of tables to load once"),
)
def _setup(spark: SparkSession, arguments: Namespace) -> None:
    """Create the curated tables and the report views in the catalog, and list them."""
    namespaces = options.build_namespaces(arguments)
    warehouse = set_up_warehouse(spark, arguments.warehouse, namespaces)
    if arguments.load_from:
        load_once(Warehouse(spark, arguments.load_from), warehouse)
    options.print_rows(list_objects(spark, namespaces))


@_register_command(
    "end-to-end",
    _option("--topic-folder", required=True),
    options.add_warehouse,
    options.add_checkpoint,
    options.add_rules,
)
def _end_to_end(spark: SparkSession, arguments: Namespace) -> None:
    """Set up the warehouse, ingest a folder of messages, write the insights and verify the load."""
    topic = FolderTopic(arguments.topic_folder)
    namespaces = options.build_namespaces(arguments)
    folders = (arguments.warehouse, arguments.checkpoint_dir)
    options.print_rows(
        run_end_to_end(spark, topic, *folders, namespaces, build_rules(arguments))
    )


@_register_command(
    "insights",
    options.add_sink,
    options.add_rules,
    options.add_explainer,
    _option(
        "--limit",
        type=int,
        default=DEFAULT_LIMIT,
        help="how many of the newest (default: %(default)s)",
    ),
    _option(
        "--all",
        dest="limit",
        action="store_const",
        const=None,
        help="the whole backlog",
    ),
)
def _insights(spark: SparkSession, arguments: Namespace) -> None:
    """Score and explain the anomalies that have no insight yet."""
    sink = options.build_sink(spark, arguments)
    if sink is None:
        raise UsageError("give either --warehouse or --connector")
    result = explain_stored_anomalies(
        sink,
        arguments.limit,
        build_rules(arguments),
        options.build_explainer(arguments),
    )
    print(f"fetched {result.fetched}, written {result.written}")


@_register_command("rescore", options.add_warehouse, _TARGET_OPTION, options.add_rules)
def _rescore(spark: SparkSession, arguments: Namespace) -> None:
    """Rescore insights with the given rules and write them to a new table."""
    insights_df = build_warehouse(spark, arguments).insights.read()
    target_table = Warehouse(spark, arguments.target).insights
    print(
        f"updated {rescore_insights(insights_df, target_table, build_rules(arguments)).count()}"
    )


@_register_command("compact-metrics", options.add_warehouse, _TARGET_OPTION)
def _compact_metrics(spark: SparkSession, arguments: Namespace) -> None:
    """Compact the metric log into a new table with the latest row per group."""
    updates_df = build_warehouse(spark, arguments).metrics.read()
    options.print_rows(
        maintenance.compact_metrics(
            updates_df, Warehouse(spark, arguments.target).metrics
        )
    )


@_register_command("reconcile", options.add_warehouse, _TARGET_OPTION)
def _reconcile(spark: SparkSession, arguments: Namespace) -> None:
    """Reconcile the metric log against the fact table and write a corrected copy."""
    warehouse = build_warehouse(spark, arguments)
    target_table = Warehouse(spark, arguments.target).metrics
    findings_df = maintenance.reconcile_metrics(
        warehouse.facts.read(), warehouse.metrics.read(), target_table
    )
    options.print_rows(findings_df.groupBy("finding").count())


@_register_command("dedupe-loads", options.add_warehouse, _TARGET_OPTION)
def _dedupe_loads(spark: SparkSession, arguments: Namespace) -> None:
    """Deduplicate facts and errors by message and write them as compacted daily partitions."""
    duplicates_df = maintenance.dedupe_loads(
        build_warehouse(spark, arguments), Warehouse(spark, arguments.target)
    )
    options.print_rows(
        duplicates_df.groupBy("table_name").agg(
            F.sum("removed_count").alias("removed_count")
        )
    )


@_register_command(
    "reprocess", options.add_warehouse, _TARGET_OPTION, options.add_rules
)
def _reprocess(spark: SparkSession, arguments: Namespace) -> None:
    """Move error rows that pass the given rules into the fact table and write the rest to a new table."""
    warehouse = build_warehouse(spark, arguments)
    target_table = Warehouse(spark, arguments.target).errors
    recovered_df = maintenance.reprocess_errors(
        warehouse.errors.read(), warehouse.facts, target_table, build_rules(arguments)
    )
    print(f"moved {recovered_df.count()}")


@_register_command("repair", options.add_warehouse, options.add_rules)
def _repair(spark: SparkSession, arguments: Namespace) -> None:
    """Reprocess errors, deduplicate replayed rows and correct metrics and daily sales, in place."""
    options.print_rows(
        repair_warehouse(
            build_warehouse(spark, arguments), build_rules(arguments)
        ).orderBy("event_date")
    )


@_register_command(
    "compact-days",
    options.add_warehouse,
    _option(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="the first UTC day to leave alone",
    ),
    _option(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the target size (default: %(default)s)",
    ),
)
def _compact_days(spark: SparkSession, arguments: Namespace) -> None:
    """Compact small files in closed daily partitions, in place."""
    warehouse = build_warehouse(spark, arguments)
    for layout in (*CURATED, UNIQUE_EVENTS, ORDER_SLOTS):
        for day in compact_closed_partitions(
            warehouse.log(layout), arguments.before, arguments.file_bytes
        ):
            print(f"compacted {layout.name} {day}")


@_register_command(
    "daily-sales",
    options.add_warehouse,
    _option(
        "--loaded-from", type=utc_time, help="spans may overlap and come in any order"
    ),
    _option("--loaded-before", type=utc_time, required=True),
)
def _daily_sales(spark: SparkSession, arguments: Namespace) -> None:
    """Merge facts ingested within a time range into the daily sales table."""
    warehouse = build_warehouse(spark, arguments)
    loaded_at = F.col("ingestion_timestamp")
    incremental_df = warehouse.facts.read().filter(loaded_at < arguments.loaded_before)
    if arguments.loaded_from:
        incremental_df = incremental_df.filter(loaded_at >= arguments.loaded_from)
    merge_daily_sales(incremental_df, warehouse.serving(DAILY_SALES))


@_register_command(
    "customer-sketches",
    options.add_warehouse,
    _option("--since", type=utc_time, help="keep earlier days"),
)
def _customer_sketches(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild the hourly sketches of distinct customers."""
    warehouse = build_warehouse(spark, arguments)
    store_customer_sketches(
        warehouse.facts, warehouse.serving(CUSTOMER_SKETCHES), arguments.since
    )


@_register_command(
    "fit-fraud-model",
    _EVENTS_OPTION,
    _option("--reviews", required=True, help="a Parquet table of analysts' verdicts"),
    _option(
        "--test-from",
        type=utc_time,
        required=True,
        help="later verdicts only judge the model",
    ),
    _option(
        "--model-dir",
        required=True,
        help="a new folder for the model and its quality report",
    ),
)
def _fit_fraud_model(spark: SparkSession, arguments: Namespace) -> None:
    """Train a fraud model using analyst reviews as labels."""
    events_df = spark.read.schema(SALE_EVENT_SCHEMA).parquet(arguments.events)
    reviews_df = spark.read.schema(ORDER_REVIEW_SCHEMA).parquet(arguments.reviews)
    result = train_fraud_model(
        events_df, reviews_df, arguments.test_from, arguments.model_dir
    )
    print(f"area under the ROC curve on the test orders: {result.test_auc}")


@_register_command(
    "score-orders",
    _EVENTS_OPTION,
    _option("--model-dir", required=True),
    options.add_output,
)
def _score_orders(spark: SparkSession, arguments: Namespace) -> None:
    """Score orders with a saved fraud model."""
    events_df = spark.read.schema(SALE_EVENT_SCHEMA).parquet(arguments.events)
    options.output_result(score_orders(events_df, arguments.model_dir), arguments)


@_register_command("stream-dedupe", *_TOPIC_STREAM_OPTIONS)
def _stream_dedupe(spark: SparkSession, arguments: Namespace) -> None:
    """Stream deduplicated events from a topic into a table."""
    deduped_table = build_warehouse(spark, arguments).log(UNIQUE_EVENTS)
    await_all(
        start_dedupe(
            build_topic(arguments).read_stream(spark),
            deduped_table,
            build_stream_options(arguments),
        )
    )


@_register_command("stream-insights", *_TOPIC_STREAM_OPTIONS, options.add_rules)
def _stream_insights(spark: SparkSession, arguments: Namespace) -> None:
    """Score and explain anomalies as they arrive."""
    messages_df = build_topic(arguments).read_stream(spark)
    insights_table = build_warehouse(spark, arguments).insights
    await_all(
        start_insights(
            messages_df,
            insights_table,
            build_stream_options(arguments),
            build_rules(arguments),
        )
    )


@_register_command(
    "stream-alerts",
    *_TOPIC_STREAM_OPTIONS,
    options.add_rules,
    _option("--invalid-rate", type=float, default=LIVE_ALERT_LIMITS.invalid_rate),
    _option("--anomaly-count", type=int, default=LIVE_ALERT_LIMITS.anomaly_count),
    _option("--min-events", type=int, default=LIVE_ALERT_LIMITS.min_events),
)
def _stream_alerts(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain data quality counts and alert flags per five-minute window."""
    messages_df = build_topic(arguments).read_stream(spark)
    periods_table = build_warehouse(spark, arguments).serving(serving.QUALITY_PERIODS)
    limits = AlertLimits(
        arguments.invalid_rate, arguments.anomaly_count, arguments.min_events
    )
    stream_options = build_stream_options(arguments)
    rules = build_rules(arguments)
    await_all(
        serving.start_quality_alerts(
            messages_df, periods_table, stream_options, limits, rules=rules
        )
    )


@_register_command("stream-latest-metrics", *_TABLE_STREAM_OPTIONS)
def _stream_latest_metrics(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain a serving table with the latest totals per metric group."""
    warehouse = build_warehouse(spark, arguments)
    stream_options = build_stream_options(arguments)
    latest_table = warehouse.serving(serving.LATEST_METRICS)
    await_all(
        serving.start_latest_metrics(
            stream_options.follow(warehouse.metrics, "latest_metrics"),
            latest_table,
            stream_options,
        )
    )


@_register_command(
    "stream-rolling-kpis",
    *_TABLE_STREAM_OPTIONS,
    _option(
        "--drop-late",
        action="store_true",
        help="apply the watermark and release closed windows",
    ),
)
def _stream_rolling_kpis(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain rolling one-hour KPIs per currency."""
    warehouse = build_warehouse(spark, arguments)
    stream_options = build_stream_options(arguments)
    facts_df = stream_options.follow(warehouse.facts, "rolling_kpis")
    await_all(
        serving.start_rolling_kpis(
            facts_df, warehouse, stream_options, arguments.drop_late
        )
    )


@_register_command("stream-bursts", *_TABLE_STREAM_OPTIONS)
def _stream_bursts(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain the table of order bursts per customer."""
    warehouse = build_warehouse(spark, arguments)
    stream_options = build_stream_options(arguments)
    await_all(
        start_order_bursts(
            stream_options.follow(warehouse.facts, "order_bursts"),
            warehouse,
            stream_options,
        )
    )


@_register_command(
    "show",
    _option(
        "name", choices=list(_LIVE_VIEWS), metavar="NAME", help="one of: %(choices)s"
    ),
    options.add_warehouse,
    options.add_output,
)
def _show_live_view(spark: SparkSession, arguments: Namespace) -> None:
    """Show the current results from a table maintained by another command."""
    options.output_result(
        _LIVE_VIEWS[arguments.name](build_warehouse(spark, arguments)), arguments
    )


@_register_command(
    "report",
    _option(
        "name",
        choices=list(discover_plans()),
        metavar="NAME",
        help="one of: %(choices)s",
    ),
    _option(
        "--data-dir", required=True, help="a warehouse, or a folder of exported tables"
    ),
    _option(
        "--as-of",
        type=utc_time,
        help="the time that counts as now (default: the clock)",
    ),
    _option(
        "--set",
        type=options.key_and_value,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    ),
    options.add_output,
)
def _report(spark: SparkSession, arguments: Namespace) -> None:
    """Run a predefined report query."""
    plan = discover_plans()[arguments.name]
    params = options.parse_plan_params(plan, arguments.set)
    if arguments.as_of:
        if "as_of" not in inspect.signature(plan).parameters:
            raise UsageError(f"{arguments.name} does not depend on the time")
        params["as_of"] = arguments.as_of
    options.output_result(plan(spark, arguments.data_dir, **params), arguments)
