from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.building import (
    NOON,
    time_from_noon,
    error,
    event,
    fact,
    make_message,
    messages_df,
    stored_events_df,
    make_metric_update,
    metric_updates_df,
)
from tests.comparing import assert_results_equal, sorted_rows
from tests.failing import crash_at_move
from tillstream.jobs.compaction import compact_closed_partitions
from tillstream.jobs.insights import explain_stored_anomalies
from tillstream.operators.metrics import rolling_kpis
from tillstream.operators.monitoring import filter_alerting_periods
from tillstream.rules import AlertLimits
from tillstream.schemas import MESSAGE_SCHEMA, METRIC_UPDATE_SCHEMA, STORED_EVENT_SCHEMA
from tillstream.sources.connectors import ExternalWarehouse
from tillstream.sources.topics import FolderTopic
from tillstream.streaming import serving
from tillstream.streaming.bursts import current_bursts, start_order_bursts
from tillstream.streaming.dedupe import UNIQUE_EVENTS, start_dedupe
from tillstream.streaming.ingest import IngestJob
from tillstream.streaming.insights import start_insights
from tillstream.streaming.recovery import run_until_crash
from tillstream.streaming.replay import ReplayWorkspace
from tillstream.streaming.runner import await_all


def make_ingest_job(replay):
    return IngestJob(FolderTopic(replay.inbox), replay.tables, replay.options)


def read_metric_log(replay):
    return sorted_rows(
        replay.tables.metrics.read(), "window_start", "order_count", "gross_sales"
    )


def list_data_files(replay):
    return {
        path for path in Path(replay.tables.folder).rglob("*.parquet") if path.is_file()
    }


def replay_last_batch(replay, start_queries):
    """Delete the latest checkpoint commit to simulate a crash just before it, then restart the query."""
    commits = Path(replay.options.checkpoint_dir).glob("*/commits/[0-9]*")
    latest_commit = max(commits, key=lambda path: int(path.name))
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink()
    [query] = start_queries()
    await_all([query])
    assert query.recentProgress[0].batchId == int(latest_commit.name)


def test_watermark_drops_late_events_from_metrics_only_and_evicts_closed_windows(
    spark, replay
):
    job = make_ingest_job(replay)
    distant_past = NOON.replace(year=1)
    replay.deliver(
        messages_df(
            make_message(0, event(100, time_from_noon(minutes=11))),
            make_message(1, event(50, NOON)),
            make_message(2, event(50, time_from_noon(days=9), quantity=0)),
            make_message(5, event(3, distant_past)),
        )
    )
    job.run(spark)
    replay.deliver(
        messages_df(
            make_message(3, event(7, time_from_noon(seconds=59))),
            make_message(4, event(5, time_from_noon(minutes=1))),
        )
    )
    queries = job.start(spark)
    await_all(queries)

    assert sorted_rows(replay.tables.facts.read(), "kafka_offset", "batch_id") == [
        (0, 0),
        (1, 0),
        (3, 1),
        (4, 1),
        (5, 0),
    ]
    assert read_metric_log(replay) == [
        (distant_past, 1, 3),
        (NOON, 1, 50),
        (time_from_noon(minutes=1), 1, 5),
        (time_from_noon(minutes=11), 1, 100),
    ]
    assert [query.lastProgress.numInputRows for query in queries] == [2, 2]
    [state] = queries[-1].lastProgress.stateOperators
    assert (state.numRowsRemoved, state.numRowsTotal) == (2, 2)


def test_max_clock_lead_prevents_future_events_from_advancing_watermark(spark, replay):
    job = replace(
        make_ingest_job(replay), coarse=True, max_clock_lead=timedelta(minutes=5)
    )
    batches = [
        messages_df(make_message(0, event(1, time_from_noon(days=3650)))),
        messages_df(make_message(1, event(2))),
    ]
    replay.run(batches, partial(job.start, spark))
    assert read_metric_log(replay) == [(NOON, 1, 2)]
    assert replay.tables.facts.read().count() == 2


def test_crash_between_write_and_commit_creates_no_duplicates(spark, replay):
    job = make_ingest_job(replay)
    replay.deliver(messages_df(make_message(0, event(100)), make_message(1, None)))
    run_until_crash(spark, job)
    written_rows = sorted_rows(replay.tables.read_loaded())
    assert len(written_rows) == 2 and read_metric_log(replay) == [(NOON, 1, 100)]
    assert not list(Path(replay.options.checkpoint_dir).glob("*/commits/[0-9]*"))

    files_before_restart = list_data_files(replay)
    replay.deliver(messages_df(make_message(2, event(50))))
    job.run(spark)
    assert files_before_restart < list_data_files(replay)
    assert (
        sorted_rows(replay.tables.read_loaded().filter("batch_id = 0")) == written_rows
    )
    destinations = sorted_rows(replay.tables.read_loaded(), "kafka_offset", "stored_in")
    assert destinations == [(0, "facts"), (1, "errors"), (2, "facts")]
    assert read_metric_log(replay) == [(NOON, 1, 100), (NOON, 2, 150)]

    files_before_rerun = list_data_files(replay)
    job.run(spark)
    assert list_data_files(replay) == files_before_rerun


def test_processing_time_trigger_reads_topic_with_special_characters_in_path(
    spark, tmp_path
):
    replay = ReplayWorkspace(spark, str(tmp_path / "spring sale, 10%"))
    options = replace(
        replay.options, trigger_interval=timedelta(milliseconds=100), state_partitions=2
    )
    queries = replace(make_ingest_job(replay), options=options).start(spark)
    try:
        for offset, amount in enumerate((100, 50)):
            replay.deliver(messages_df(make_message(offset, event(amount))).coalesce(1))
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert read_metric_log(replay) == [(NOON, 1, 100), (NOON, 2, 150)]
    assert queries[-1].lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_new_checkpoint_does_not_overwrite_previous_loads(spark, replay, tmp_path):
    replay.deliver(messages_df(make_message(0, event())))
    for name in ("old", "new"):
        options = replace(replay.options, checkpoint_dir=str(tmp_path / name))
        await_all(
            [replace(make_ingest_job(replay), options=options).start_events(spark)]
        )
    assert sorted_rows(replay.tables.facts.read(), "batch_id") == [(0,), (0,)]


def test_sink_failure_propagates_and_stops_all_queries(spark, replay):
    replay.deliver(messages_df(make_message(0, event())))
    replay.tables.facts.create()
    Path(replay.tables.metrics.path).write_text("a file where the folder should be")
    options = replace(replay.options, trigger_interval=timedelta(seconds=1))
    with pytest.raises(StreamingQueryException):
        replace(make_ingest_job(replay), options=options).run(spark)
    assert not spark.streams.active


def test_preview_prints_all_groups_without_writing_tables(spark, replay):
    replay.deliver(
        messages_df(
            *(
                make_message(offset, event(category=f"kind{offset}"))
                for offset in range(150)
            )
        )
    )
    jvm = spark._jvm
    captured_output = jvm.java.io.ByteArrayOutputStream()
    console = getattr(getattr(jvm.scala, "Console$"), "MODULE$")
    original_stdout = console.out()
    console.setOutDirect(jvm.java.io.PrintStream(captured_output, True))
    try:
        replace(make_ingest_job(replay), sink=None).run(spark)
    finally:
        console.setOutDirect(original_stdout)
    assert captured_output.toString().count("|kind") == 150
    assert not Path(replay.tables.folder).exists()


def test_external_connector_works_as_sink(spark, replay, tmp_path):
    replay.deliver(messages_df(make_message(0, event(6000))))
    sink = ExternalWarehouse(
        spark, "orc", table_option="path", table_prefix=f"{tmp_path}/"
    )
    replace(make_ingest_job(replay), sink=sink).run(spark)
    facts_df = spark.read.orc(str(tmp_path / "fact_events"))
    assert (facts_df.columns, facts_df.count()) == (STORED_EVENT_SCHEMA.names, 1)
    assert (
        spark.read.orc(str(tmp_path / "metric_updates")).columns
        == METRIC_UPDATE_SCHEMA.names
    )
    assert not (tmp_path / "error_events").exists()
    assert [explain_stored_anomalies(sink).written for _ in range(2)] == [1, 0]
    assert sorted_rows(
        spark.read.orc(str(tmp_path / "anomaly_insights")), "order_id", "risk_score"
    ) == [("O1", 65)]


def test_dedupe_keeps_first_event_per_id_across_batches_restarts_and_replays(replay):
    deduped_table = replay.tables.log(UNIQUE_EVENTS)
    start_queries = partial(
        start_dedupe, replay.stream(MESSAGE_SCHEMA), deduped_table, replay.options
    )
    first_batch_df = messages_df(
        make_message(0, event(), time_from_noon(seconds=1)),
        make_message(1, event(), kafka_partition=1),
        make_message(2, event()),
        make_message(3, event()),
        make_message(4, None),
        make_message(5, None),
    )
    second_batch_df = messages_df(
        make_message(6, event(99), time_from_noon(days=400)),
        make_message(7, event(event_id="e1")),
        make_message(8, None),
    )
    replay.run([first_batch_df, second_batch_df], start_queries)
    replay_last_batch(replay, start_queries)
    replay.run([messages_df(make_message(9, event(event_id="e1")))], start_queries)
    assert sorted_rows(deduped_table.read(), "kafka_offset") == [
        (2,),
        (4,),
        (5,),
        (7,),
        (8,),
    ]


def test_insights_use_first_occurrence_and_are_idempotent_on_replay(replay):
    start_queries = partial(
        start_insights,
        replay.stream(MESSAGE_SCHEMA),
        replay.tables.insights,
        replay.options,
    )
    first_batch_df = messages_df(
        make_message(0, event(order_id="A", quantity=0)),
        make_message(1, event(order_id="fine")),
    )
    second_batch_df = messages_df(
        make_message(
            2, event(6000, order_id="A", quantity=0), time_from_noon(seconds=1)
        ),
        make_message(3, event(order_id="B", quantity=0), time_from_noon(seconds=1)),
        make_message(
            4, event(6000, order_id="B", quantity=0), time_from_noon(seconds=1)
        ),
    )
    replay.run([first_batch_df, second_batch_df], start_queries)
    files_before_replay = list_data_files(replay)
    replay_last_batch(replay, start_queries)
    await_all(start_queries())
    assert list_data_files(replay) == files_before_replay
    assert sorted_rows(replay.tables.insights.read(), "order_id", "risk_score") == [
        ("A", 70),
        ("B", 100),
    ]


def test_stale_metric_update_does_not_overwrite_newer_version(replay):
    latest_table = replay.tables.serving(serving.LATEST_METRICS)
    start_queries = partial(
        serving.start_latest_metrics,
        replay.stream(METRIC_UPDATE_SCHEMA),
        latest_table,
        replay.options,
    )
    latest_updates = [
        make_metric_update(5, 3, 30),
        make_metric_update(7, 2, 20, currency=None),
    ]
    replay.run(
        [
            metric_updates_df(
                latest_updates[0], make_metric_update(1, 1, 10, currency=None)
            ),
            metric_updates_df(make_metric_update(4, 2, 20), latest_updates[1]),
        ],
        start_queries,
    )
    replay_last_batch(replay, start_queries)
    assert_results_equal(latest_table.read(), metric_updates_df(*latest_updates))


def test_rolling_kpis_are_independent_of_batch_boundaries(replay):
    kpis_table = replay.tables.serving(serving.ROLLING_KPIS)
    rows = [
        fact(time=time_from_noon(days=3)),
        fact(currency=None),
        fact(0, 5, time_from_noon(minutes=7), currency=None),
        fact(time=None),
    ]
    start_queries = partial(
        serving.start_rolling_kpis,
        replay.stream(STORED_EVENT_SCHEMA),
        replay.tables,
        replay.options,
    )
    replay.run(
        [stored_events_df(*rows[:2]), stored_events_df(*rows[2:])], start_queries
    )
    assert_results_equal(kpis_table.read(), rolling_kpis(stored_events_df(*rows)))
    assert kpis_table.read().count() == 12 + 13


def test_alert_is_stored_once_and_cleared_when_invalid_rate_recovers(replay):
    periods_table = replay.tables.serving(serving.QUALITY_PERIODS)
    start_queries = partial(
        serving.start_quality_alerts,
        replay.stream(MESSAGE_SCHEMA),
        periods_table,
        replay.options,
        AlertLimits(0.5, 9),
    )
    replay.run(
        [
            messages_df(
                make_message(0, None), make_message(1, event(), time_from_noon(days=2))
            )
        ],
        start_queries,
    )
    replay_last_batch(replay, start_queries)
    assert sorted_rows(filter_alerting_periods(periods_table.read())) == [
        (NOON, 1, 1, 0, 1.0, True, False)
    ]
    replay.run(
        [messages_df(make_message(2, event(), time_from_noon(minutes=4)))],
        start_queries,
    )
    assert filter_alerting_periods(periods_table.read()).isEmpty()


def test_late_order_merges_two_bursts(replay):
    start_queries = partial(
        start_order_bursts,
        replay.stream(STORED_EVENT_SCHEMA),
        replay.tables,
        replay.options,
    )
    burst_rows = [
        fact(time=time_from_noon(minutes=minute)) for minute in (0, 0, 5, 25, 26, 36)
    ]
    non_burst_rows = [
        fact(time=time_from_noon(minutes=46, microseconds=1)),
        *[fact(customer_id="")] * 3,
        fact(time=None),
    ]
    replay.run([stored_events_df(*burst_rows, *non_burst_rows)], start_queries)
    assert sorted_rows(current_bursts(replay.tables), "order_count") == [(3,), (3,)]
    replay.run(
        [
            stored_events_df(
                fact(time=time_from_noon(minutes=15)),
                fact(time=time_from_noon(minutes=2)),
            )
        ],
        start_queries,
    )
    replay_last_batch(replay, start_queries)
    assert sorted_rows(current_bursts(replay.tables)) == [
        ("C1", NOON, time_from_noon(minutes=36), 8, 160.0)
    ]


def test_bursts_and_rolling_windows_span_midnight(replay):
    rows = [
        fact(time=time_from_noon(hours=12, minutes=minute))
        for minute in (2, -8, 12, -17, 40)
    ]
    facts_df = replay.stream(STORED_EVENT_SCHEMA)
    tables = replay.tables
    options = replay.options
    replay.run(
        [
            stored_events_df(*rows[:1]),
            stored_events_df(*rows[1:2]),
            stored_events_df(*rows[2:]),
        ],
        lambda: start_order_bursts(facts_df, tables, options)
        + serving.start_rolling_kpis(facts_df, tables, options),
    )
    assert sorted_rows(current_bursts(tables)) == [
        (
            "C1",
            time_from_noon(hours=12, minutes=-17),
            time_from_noon(hours=12, minutes=12),
            4,
            80.0,
        )
    ]
    assert_results_equal(
        tables.serving(serving.ROLLING_KPIS).read(),
        rolling_kpis(stored_events_df(*rows)),
    )


def test_streams_process_each_load_exactly_once_across_crashes_and_compaction(replay):
    facts_table = replay.tables.facts

    def consume_and_count_orders(consumer_name):
        consumer = ReplayWorkspace(replay.spark, f"{replay.folder}/{consumer_name}")
        queries = serving.start_rolling_kpis(
            consumer.options.follow(facts_table, "rolling_kpis"),
            consumer.tables,
            consumer.options,
        )
        await_all(
            queries
            + start_order_bursts(
                consumer.options.follow(facts_table, "order_bursts"),
                consumer.tables,
                consumer.options,
            )
        )
        noon_window_df = (
            consumer.tables.serving(serving.ROLLING_KPIS)
            .read()
            .filter(F.col("window_start") == NOON)
        )
        return sorted_rows(noon_window_df, "order_count"), sorted_rows(
            current_bursts(consumer.tables), "order_count"
        )

    load_df = stored_events_df(fact(1), fact(2), fact(3, time=time_from_noon(days=1)))
    with crash_at_move(1):
        facts_table.append(load_df, "a")
    assert consume_and_count_orders("old") == ([(2,)], [])
    facts_table.append(load_df, "a")
    facts_table.append(stored_events_df(fact(4)), "b")
    assert compact_closed_partitions(facts_table, time_from_noon(days=9).date()) == [
        "2025-03-10"
    ]
    assert (
        consume_and_count_orders("old")
        == consume_and_count_orders("new")
        == ([(3,)], [(3,)])
    )


def test_micro_batch_does_not_read_historical_files(replay):
    tables, options = replay.tables, replay.options

    def run_batch(timestamp):
        tables.facts.append(stored_events_df(*[fact(time=timestamp)] * 3))
        tables.metrics.append(metric_updates_df(make_metric_update(1, 1, 1, timestamp)))
        replay.deliver(
            messages_df(make_message(0, event(quantity=0, order_id="known"), timestamp))
        )
        latest_table = tables.serving(serving.LATEST_METRICS)
        await_all(
            serving.start_latest_metrics(
                options.follow(tables.metrics, "latest_metrics"), latest_table, options
            )
            + start_order_bursts(
                options.follow(tables.facts, "order_bursts"), tables, options
            )
            + start_insights(replay.stream(MESSAGE_SCHEMA), tables.insights, options)
        )

    tables.errors.append(
        stored_events_df(
            error(order_id="known", anomaly_reason="non_positive_quantity")
        )
    )
    explain_stored_anomalies(tables)
    run_batch(NOON)
    original_contents = {path: path.read_bytes() for path in list_data_files(replay)}
    for path in original_contents:
        # Deliberately corrupted, so that reading it would fail.
        path.write_bytes(b"not parquet")
    run_batch(time_from_noon(days=1))
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert (
        tables.serving(serving.LATEST_METRICS).read().count()
        == current_bursts(tables).count()
        == 2
    )
    assert tables.insights.read().count() == 1
