"""Command-line option groups and the builders that turn them into job configuration."""

import inspect
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import MINUTE, SECOND, to_utc
from tillstream.jobs.setup import DEFAULT_NAMESPACES, Namespaces, set_up_warehouse
from tillstream.operators.explainers import Explainer, explain_by_template
from tillstream.operators.model_explainer import ModelExplainer
from tillstream.rules import DEFAULT_RULES, Rules
from tillstream.sources.connectors import ExternalWarehouse
from tillstream.sources.topics import FolderTopic, KafkaTopic
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.runner import StreamOptions


class UsageError(Exception):
    """Raised when options are well-formed but incompatible."""


def utc_time(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no time zone."""
    return to_utc(datetime.fromisoformat(text))


def minutes(text: str) -> timedelta:
    """Parse a number of minutes into a timedelta."""
    return float(text) * MINUTE


def key_and_value(text: str) -> tuple[str, str]:
    """Parse `key=value`, expanding `$NAME` in the value from the environment to keep secrets out of job logs."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected key=value")
    return key, os.path.expandvars(value)


def parse_plan_params(
    plan: Callable[..., DataFrame], raw_params: Iterable[tuple[str, str]]
) -> dict[str, Any]:
    """Parse the parameters of a predefined query, converting each to the type of its default value."""
    type_parsers = {
        datetime: utc_time,
        date: date.fromisoformat,
        int: int,
        float: float,
        str: str,
    }
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(plan).parameters.items()
    }
    parsers = {
        name: type_parsers[type(value)]
        for name, value in defaults.items()
        if type(value) in type_parsers
    }
    try:
        return {name: parsers[name](text) for name, text in raw_params}
    except (KeyError, ValueError) as error:
        raise UsageError(
            f"cannot set {error}; the query's settings are: {', '.join(parsers) or 'none'}"
        ) from error


def add_rules(parser: ArgumentParser) -> None:
    """Add options for the validation and anomaly thresholds."""
    group = parser.add_argument_group("limits")
    group.add_argument(
        "--max-order-amount", type=float, default=DEFAULT_RULES.max_order_amount
    )
    group.add_argument(
        "--amount-tolerance", type=float, default=DEFAULT_RULES.amount_tolerance
    )
    group.add_argument("--high-quantity", type=int, default=DEFAULT_RULES.high_quantity)
    group.add_argument("--high-amount", type=float, default=DEFAULT_RULES.high_amount)


def build_rules(args: Namespace) -> Rules:
    """Build the rules from the `add_rules` options."""
    return Rules(
        args.max_order_amount,
        args.amount_tolerance,
        args.high_quantity,
        args.high_amount,
    )


def add_explainer(parser: ArgumentParser) -> None:
    """Add the option that selects how insight text is generated."""
    parser.add_argument(
        "--model",
        metavar="MODULE:FUNCTION",
        help="loads a language model (default: templates)",
    )


def build_explainer(args: Namespace) -> Explainer:
    """Build the explainer from the `add_explainer` option."""
    return (
        ModelExplainer(args.model, resolve_name(args.model))
        if args.model
        else explain_by_template
    )


def add_topic(parser: ArgumentParser) -> None:
    """Add options for a Kafka or file-based topic."""
    group = parser.add_argument_group("topic")
    backend_group = group.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--brokers", help="Kafka bootstrap servers")
    backend_group.add_argument(
        "--topic-folder", help="a folder of message files, in place of a broker"
    )
    group.add_argument(
        "--topic", default="sales", help="the topic's name (default: %(default)s)"
    )
    group.add_argument(
        "--partitions",
        type=int,
        default=FolderTopic.partitions,
        help="when publishing to a folder",
    )
    group.add_argument(
        "--broker-option",
        type=key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )


def build_topic(args: Namespace) -> KafkaTopic | FolderTopic:
    """Build the topic from the `add_topic` options."""
    if args.brokers:
        return KafkaTopic(args.brokers, args.topic, dict(args.broker_option))
    return FolderTopic(args.topic_folder, args.topic, args.partitions)


def add_checkpoint(parser: ArgumentParser) -> None:
    """Add the checkpoint directory option."""
    parser.add_argument(
        "--checkpoint-dir",
        required=True,
        help="durable shared storage; keep it between runs",
    )


def add_stream(parser: ArgumentParser) -> None:
    """Add the checkpoint, trigger, watermark and state options for a streaming job."""
    add_checkpoint(parser)
    group = parser.add_argument_group("stream")
    trigger_group = group.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--trigger-seconds", type=float, default=StreamOptions.trigger_interval / SECOND
    )
    trigger_group.add_argument(
        "--run-to-end", action="store_true", help="take what is waiting, then stop"
    )
    group.add_argument(
        "--watermark-minutes",
        type=float,
        default=StreamOptions.watermark_delay / MINUTE,
    )
    group.add_argument(
        "--state-partitions", type=int, help="fixed by the first start of a checkpoint"
    )


def build_stream_options(args: Namespace) -> StreamOptions:
    """Build the streaming configuration from the `add_stream` options."""
    return StreamOptions(
        args.checkpoint_dir,
        None if args.run_to_end else args.trigger_seconds * SECOND,
        args.watermark_minutes * MINUTE,
        args.state_partitions,
    )


def add_warehouse(parser: ArgumentParser, required: bool = True) -> None:
    """Add options for the location and catalog registration of the curated tables."""
    group = parser.add_argument_group("warehouse")
    group.add_argument(
        "--warehouse", required=required, help="the folder that holds the tables"
    )
    group.add_argument(
        "--catalog",
        action="store_true",
        help="keep the tables and views in the catalog current",
    )
    group.add_argument("--curated-database", default=DEFAULT_NAMESPACES.curated)
    group.add_argument("--marts-database", default=DEFAULT_NAMESPACES.marts)


def build_namespaces(args: Namespace) -> Namespaces:
    """Build the catalog namespaces from the `add_warehouse` options."""
    return Namespaces(args.curated_database, args.marts_database)


def build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Build the warehouse from the `add_warehouse` options."""
    if args.catalog:
        return set_up_warehouse(spark, args.warehouse, build_namespaces(args))
    return Warehouse(spark, args.warehouse)


def add_sink(parser: ArgumentParser) -> None:
    """Add options for the ingest job's sink."""
    add_warehouse(parser, required=False)
    group = parser.add_argument_group("external database, in place of --warehouse")
    group.add_argument("--connector", help="a Spark data source such as jdbc")
    group.add_argument(
        "--connector-option",
        type=key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    group.add_argument(
        "--table-option",
        default=ExternalWarehouse.table_option,
        help="the option that names a table",
    )
    group.add_argument(
        "--table-prefix",
        default="",
        help="put before each table's name, such as 'curated.'",
    )


def build_sink(
    spark: SparkSession, args: Namespace
) -> Warehouse | ExternalWarehouse | None:
    """Build the sink from the `add_sink` options, or return None (preview mode) if none is configured."""
    if args.connector and args.warehouse:
        raise UsageError("give either --warehouse or --connector")
    if args.connector:
        options = dict(args.connector_option)
        return ExternalWarehouse(
            spark, args.connector, options, args.table_option, args.table_prefix
        )
    return build_warehouse(spark, args) if args.warehouse else None


def add_output(parser: ArgumentParser) -> None:
    """Add options for the output destination and format."""
    group = parser.add_argument_group("output")
    group.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of printing them",
    )
    group.add_argument(
        "--rows", type=int, help="print at most so many rows (default: all)"
    )
    group.add_argument(
        "--json", action="store_true", help="print one JSON object per row"
    )


def output_result(df: DataFrame, args: Namespace) -> None:
    """Write or print a result according to the `add_output` options."""
    if args.output:
        df.write.parquet(args.output)
    else:
        print_rows(df if args.rows is None else df.limit(args.rows), args.json)


def print_rows(df: DataFrame, as_json: bool = False) -> None:
    """Print every row as JSON, or as TSV with a header. Rows are fetched one partition at a time."""
    if as_json:
        line = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    else:
        print(*df.columns, sep="\t")
        line = F.to_csv(F.struct("*"), {"sep": "\t"})
    for (text,) in df.select(line).toLocalIterator():
        print(text)
