import json
from pathlib import Path

import pytest

from tests.building import (
    NOON,
    time_from_noon,
    event,
    events,
    make_insight,
    insights,
    make_metric_update,
    metric_updates_df,
)
from tillstream.cli import build_parser, main, options
from tillstream.cli.commands import COMMANDS
from tillstream.plans.index import discover_plans
from tillstream.sources.topics import KafkaTopic


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Publish four events to a topic, ingest them into a warehouse and return the base directory."""
    base_dir = tmp_path_factory.mktemp("shop")
    high_value_events = [
        event(amount, event_id=f"E{amount}", order_id=f"O{amount}")
        for amount in (6000, 12_000)
    ]
    events(event(), event(), *high_value_events).write.parquet(f"{base_dir}/events")
    run(f"publish --events {base_dir}/events --topic-folder {base_dir}/topic")
    path_args = f"--topic-folder {base_dir}/topic --warehouse {base_dir}/tables --checkpoint-dir {base_dir}/state"
    run(f"ingest {path_args} --run-to-end")
    return base_dir


def run(command_line):
    main(command_line.split())


def test_reports_kpis_as_json(shop, capsys):
    run(
        f"report realtime_kpis --data-dir {shop}/tables --as-of {NOON.isoformat()} --json"
    )
    kpis = json.loads(capsys.readouterr().out)
    assert (kpis["orders_last_loaded_period"], kpis["sales_last_loaded_period"]) == (
        3,
        6040.0,
    )


def test_prints_all_rows_unless_limited(tmp_path, capsys):
    metric_updates_df(
        *(make_metric_update(1, 1, 1, time_from_noon(days=day)) for day in range(110))
    ).write.parquet(f"{tmp_path}/metric_updates.parquet")
    insights(*(make_insight(str(i)) for i in range(30))).write.parquet(
        f"{tmp_path}/anomaly_insights.parquet"
    )
    for command, expected_line_count in (
        ("report sales_trends --json --data-dir", 110),
        ("report sales_trends --rows 3 --data-dir", 1 + 3),
        ("report latest_insights --set limit=25 --json --data-dir", 25),
        (f"compact-metrics --target {tmp_path}/compacted --warehouse", 1 + 110),
    ):
        run(f"{command} {tmp_path}")
        assert len(capsys.readouterr().out.splitlines()) == expected_line_count


def test_insight_commands_report_their_counts(shop, capsys):
    for command in (
        "insights --limit 1",
        "insights --all",
        f"rescore --target {shop}/rescored --high-quantity 1",
    ):
        run(f"{command} --warehouse {shop}/tables")
    assert capsys.readouterr().out.splitlines() == [
        "fetched 1, written 1",
        "fetched 1, written 1",
        "updated 2",
    ]


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("stream-dedupe {topic} {stream}", "{shop}/tables/unique_events", 3),
        ("stream-alerts {topic} {stream}", "{shop}/tables/quality_periods", 1),
        ("stream-latest-metrics {stream}", "{shop}/tables/latest_metrics", 1),
        ("stream-rolling-kpis {stream} --drop-late", "{shop}/tables/rolling_kpis", 12),
        (
            "daily-sales --loaded-from 2025-01-01 --loaded-before 2999-01-01",
            "{shop}/tables/daily_sales",
            1,
        ),
        ("customer-sketches", "{shop}/tables/customer_sketches", 1),
        ("compact-metrics --target {target}", "{target}/metric_updates", 1),
        ("reconcile --target {target}", "{target}/metric_updates", 1),
        ("dedupe-loads --target {target}", "{target}/fact_events", 3),
        ("compact-days --before 2999-01-01", "{shop}/tables/fact_events", 3),
        ("repair", "{shop}/tables/fact_events", 3),
        (
            "reprocess --target {target} --max-order-amount 11000",
            "{target}/error_events",
            1,
        ),
    ],
)
def test_command_writes_output_table(spark, shop, tmp_path, command, table, rows):
    stream_args = f"--checkpoint-dir {shop}/state --run-to-end"
    template_vars = {
        "shop": shop,
        "target": tmp_path,
        "topic": f"--topic-folder {shop}/topic",
        "stream": stream_args,
    }
    run(f"{command.format(**template_vars)} --warehouse {shop}/tables")
    assert (
        spark.read.parquet(f"{table.format(**template_vars)}.parquet").count() == rows
    )


def test_show_bursts_reads_stream_output_table(shop, capsys):
    run(
        f"stream-bursts --warehouse {shop}/tables --checkpoint-dir {shop}/state --run-to-end"
    )
    run(f"show bursts --warehouse {shop}/tables --json")
    assert json.loads(capsys.readouterr().out)["order_count"] == 3


def test_all_commands_and_queries_are_documented():
    root = Path(__file__).parents[1]
    assert [
        name for name in COMMANDS if f"`{name}" not in (root / "README.md").read_text()
    ] == []
    assert [
        name
        for name in discover_plans()
        if f"`{name}`" not in (root / "docs" / "queries.md").read_text()
    ] == []


def load_silent_model():
    return lambda prompts: [None] * len(prompts)


def test_model_option_resolves_loader_function():
    args = build_parser().parse_args(
        f"insights --warehouse w --model {__name__}:load_silent_model".split()
    )
    assert options.build_explainer(args).load_model is load_silent_model


def test_option_values_expand_environment_variables(monkeypatch):
    # Dummy secret for testing.
    monkeypatch.setenv("KEY_PASSWORD", "open-sesame")
    args = build_parser().parse_args(
        "ingest --brokers b:9092 --broker-option kafka.ssl.key.password=$KEY_PASSWORD --checkpoint-dir c".split()
    )
    topic = options.build_topic(args)
    assert topic == KafkaTopic(
        "b:9092", "sales", {"kafka.ssl.key.password": "open-sesame"}
    )
    assert "open-sesame" not in repr(topic)
    assert options.build_stream_options(args).trigger_interval.total_seconds() == 15


@pytest.mark.parametrize(
    "command_line",
    [
        "ingest --topic-folder t --checkpoint-dir c --warehouse w --connector jdbc",
        "report sales_trends --data-dir d --as-of 2025-03-10",
        "report sales_trends --data-dir d --set limit=3",
        "insights",
        "report no_such_plan --data-dir d",
    ],
)
def test_invalid_arguments_exit_with_usage_error(command_line):
    with pytest.raises(SystemExit) as exc_info:
        run(command_line)
    assert exc_info.value.code == 2
