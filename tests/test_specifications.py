"""Test that every deterministic plan matches its SQL specification on both dirty and empty tables."""

import random
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import TABLES, assert_results_equal, sorted_rows, run_spec_query
from tillstream.operators.quality import CHECKED_FIELDS, QUALITY_CHECKS
from tillstream.plans import closing, events, insights, streams
from tillstream.plans.index import discover_plans
from tillstream.plans.specifications import has_specification
from tillstream.schemas import ANOMALY_COLUMNS, METRIC_GROUP_KEYS, SALE_EVENT_SCHEMA

PLANS = discover_plans() | discover_plans([closing])
PLANS_WITH_SPECS = [name for name in PLANS if has_specification(name)]

NULLABLE = {
    "sale_events": SALE_EVENT_SCHEMA.names,
    "sale_messages": ["message_key", "message_value"],
    "fact_events": [
        "event_timestamp",
        "anomaly_reason",
        *sorted(set(SALE_EVENT_SCHEMA.names) - set(CHECKED_FIELDS)),
    ],
    "error_events": [
        "event_timestamp",
        "anomaly_reason",
        *SALE_EVENT_SCHEMA.names,
        *QUALITY_CHECKS.values(),
    ],
    "metric_updates": [],
    "anomaly_insights": ANOMALY_COLUMNS,
    "order_reviews": ["is_fraud"],
}
TABLES_ALLOWING_DUPLICATES = (
    "sale_events",
    "fact_events",
    "error_events",
    "metric_updates",
)


def inject_dirty_data(table_name: str, table: pa.Table) -> pa.Table:
    """Add nulls, duplicate rows and one hot key per ID column to a sample table."""
    rng = random.Random(table_name)
    rows = table.to_pylist()
    for row in rows:
        for column in NULLABLE[table_name]:
            if rng.random() < 0.02:
                row[column] = None
            elif column.endswith("_id") and rng.random() < 0.3:
                row[column] = "common"
    if table_name in TABLES_ALLOWING_DUPLICATES:
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[-1]] * (len(rows) // 10)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)


def is_empty(tables_dir: str) -> bool:
    return pq.read_metadata(Path(tables_dir, "fact_events.parquet")).num_rows == 0


@pytest.fixture(scope="module", params=["rough", "empty"])
def tables_dir(request, data_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp(request.param)
    for name in TABLES:
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        table = (
            inject_dirty_data(name, table)
            if request.param == "rough"
            else table.slice(0, 0)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(autouse=True)
def session_is_left_as_it_was(spark):
    initial_conf = spark.conf.getAll
    initial_databases = spark.sql("SHOW DATABASES").collect()
    yield
    assert (spark.conf.getAll, spark.sql("SHOW DATABASES").collect()) == (
        initial_conf,
        initial_databases,
    )
    assert not spark.streams.active
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize("name", PLANS_WITH_SPECS)
def test_plan_matches_sql_spec(spark, tables_dir, name):
    expected = run_spec_query(name, tables_dir)
    assert expected.num_rows or is_empty(tables_dir)
    assert_results_equal(PLANS[name](spark, tables_dir), expected)


def test_streaming_ingest_stores_every_message_with_batch_id(spark, tables_dir):
    ingested_df = streams.stream_sales_ingest(spark, tables_dir).dropna(
        subset="batch_id"
    )
    assert_results_equal(
        ingested_df.drop("batch_id"), run_spec_query("ingested_messages", tables_dir)
    )


def test_streaming_metrics_are_exact_except_for_approximate_customer_count(
    spark, tables_dir
):
    streamed_metrics = streams.stream_minute_metrics(spark, tables_dir).toArrow()
    exact_metrics = run_spec_query("exact_message_metrics", tables_dir)
    assert_results_equal(
        streamed_metrics.drop_columns("unique_customers"),
        exact_metrics.drop_columns("unique_customers"),
    )
    row_pairs = zip(
        *(
            sorted_rows(table, *METRIC_GROUP_KEYS, "unique_customers")
            for table in (streamed_metrics, exact_metrics)
        ),
        strict=True,
    )
    within_tolerance = [
        abs(actual[-1] - expected[-1]) <= max(2, 0.15 * expected[-1])
        for actual, expected in row_pairs
    ]
    assert sum(within_tolerance) >= 0.99 * len(within_tolerance)


def test_published_messages_preserve_event_fields(spark, tables_dir):
    published_df = events.publish_events(spark, tables_dir)
    assert_results_equal(
        published_df.drop("message_value"),
        run_spec_query("published_fields", tables_dir),
    )


def test_keyed_topic_partitions_by_order_id_with_contiguous_offsets(spark, tables_dir):
    published_messages = events.append_keyed_topic(spark, tables_dir).toArrow()
    source_events = pq.read_table(Path(tables_dir, "sale_events.parquet"))
    expected_runs = pa.array(
        [
            1 if channel == "web" else 2
            for channel in source_events["sales_channel"].to_pylist()
        ],
        pa.int32(),
    )
    assert sorted_rows(
        published_messages, "publish_run", "message_key", "event_id"
    ) == sorted_rows(
        source_events.append_column("run", expected_runs), "run", "order_id", "event_id"
    )
    key_partition_pairs = {
        pair
        for pair in sorted_rows(published_messages, "message_key", "kafka_partition")
        if pair[0] is not None
    }
    assert len(key_partition_pairs) == len(dict(key_partition_pairs))
    for _, partition_rows in groupby(
        sorted_rows(
            published_messages, "kafka_partition", "publish_run", "kafka_offset"
        ),
        itemgetter(0),
    ):
        assert all(
            offset == expected_offset
            for expected_offset, (_, _, offset) in enumerate(partition_rows)
        )


def test_unlimited_refresh_inserts_all_pending_insights(spark, tables_dir):
    inserted_df = insights.refresh_insights(spark, tables_dir)
    with_metadata_df = inserted_df.filter(
        "model_provider = 'rules_based_ai_baseline' AND generated_at IS NOT NULL"
    )
    assert_results_equal(
        with_metadata_df.drop("model_provider", "generated_at"),
        run_spec_query("pending_insights", tables_dir),
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in discover_plans()
        if name.startswith(("approx_", "learn_", "forecast_", "cluster_"))
    ],
)
def test_forecasts_always_return_rows_and_other_estimates_require_input(
    spark, tables_dir, name
):
    has_input = not is_empty(tables_dir)
    assert bool(sorted_rows(discover_plans()[name](spark, tables_dir))) == (
        has_input or name.startswith("forecast_")
    )
