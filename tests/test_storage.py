from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tests.building import (
    NOON,
    time_from_noon,
    event,
    events,
    fact,
    make_message,
    messages_df,
    stored_events_df,
    make_metric_update,
    metric_updates_df,
)
from tests.comparing import assert_results_equal, sorted_rows
from tests.failing import crash_at_move
from tillstream.functions.times import parse_iso_time
from tillstream.jobs.compaction import compact_closed_partitions
from tillstream.operators.messages import serialize_events
from tillstream.schemas import MESSAGE_ID_COLUMNS
from tillstream.session import get_shuffle_partitions
from tillstream.sources import files, workspace
from tillstream.sources.topics import FolderTopic, KafkaTopic
from tillstream.streaming.serving import LATEST_METRICS


def list_data_files(table):
    return set(Path(table.path).rglob("*.parquet"))


def test_rows_round_trip_through_utc_date_partitions(warehouse):
    df = stored_events_df(
        fact(time=time_from_noon(hours=-12)),
        fact(time=time_from_noon(hours=-12, microseconds=-1), category=""),
        fact(time=None),
    )
    warehouse.facts.append(df)
    assert_results_equal(warehouse.facts.read(), df)
    partition_values = {
        path.parts[-3].removeprefix("event_date=")
        for path in list_data_files(warehouse.facts)
    }
    assert partition_values == {
        "2025-03-09",
        "2025-03-10",
        "__HIVE_DEFAULT_PARTITION__",
    }


def test_append_is_idempotent_per_load_id(warehouse):
    for load_id, offset in (("a", 1), ("b", 2), ("a", 1)):
        warehouse.facts.append(stored_events_df(fact(offset)), load_id)
    assert sorted_rows(warehouse.facts.read(), "kafka_offset") == [(1,), (2,)]


def test_retry_completes_interrupted_load_without_duplicates(warehouse):
    with mock.patch(
        "tillstream.sources.tables.make_folder", side_effect=OSError
    ), pytest.raises(OSError):
        warehouse.facts.append(stored_events_df(fact(1)), "a")
    warehouse.facts.append(
        stored_events_df(fact(1), fact(2, time=time_from_noon(days=1))), "a"
    )
    assert sorted_rows(warehouse.facts.read(), "kafka_offset") == [(1,), (2,)]


def test_append_rejects_path_traversal_in_load_id(warehouse):
    with pytest.raises(ValueError, match="cannot name a folder"):
        warehouse.facts.append(stored_events_df(fact()), "../elsewhere")


def test_empty_load_creates_readable_table_without_data_files(warehouse):
    warehouse.facts.append(stored_events_df())
    assert not list_data_files(warehouse.facts)
    assert warehouse.facts.read().isEmpty()


def test_fill_rejects_table_with_rows_from_another_load(warehouse):
    warehouse.facts.append(stored_events_df(fact(1)))
    with pytest.raises(FileExistsError):
        warehouse.facts.fill(stored_events_df(fact(2)))
    assert sorted_rows(warehouse.facts.read(), "kafka_offset") == [(1,)]


def test_read_since_prunes_earlier_partitions(warehouse):
    warehouse.facts.append(
        stored_events_df(
            fact(1, time=time_from_noon(days=-1)),
            fact(2, time=time_from_noon(hours=-1)),
        )
    )
    [earlier_file] = (
        path for path in list_data_files(warehouse.facts) if "2025-03-09" in str(path)
    )
    # Deliberately corrupted, so that reading it would fail.
    earlier_file.write_bytes(b"not parquet")
    assert sorted_rows(warehouse.facts.read(since=NOON.date()), "kafka_offset") == [
        (2,)
    ]
    assert warehouse.facts.read(since=time_from_noon(days=1).date()).isEmpty()


def test_merge_reads_and_rewrites_only_affected_partitions(warehouse):
    table = warehouse.serving(LATEST_METRICS)
    table.replace(
        metric_updates_df(make_metric_update(1, 1, 1, time_from_noon(days=-1)))
    )
    original_files = list_data_files(table)
    for batch_id in (2, 3):
        table.merge(
            metric_updates_df(make_metric_update(batch_id, 1, 1)),
            lambda existing_df, updates_df: existing_df.union(updates_df),
        )
    assert sorted_rows(table.read(), "batch_id") == [(1,), (2,), (3,)]
    assert original_files < list_data_files(table)


def test_merge_handles_extreme_partition_dates(warehouse):
    table = warehouse.serving(LATEST_METRICS)
    timestamps = F.explode(
        F.lit(["0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-01:00"])
    )
    df = (
        metric_updates_df(make_metric_update(1, 1, 1))
        .withColumn("time", timestamps)
        .withColumn("window_start", parse_iso_time("time"))
    )
    for _ in range(2):
        table.merge(
            df.drop("time"),
            lambda existing_df, updates_df: existing_df.union(updates_df),
        )
    assert (table.read().count(), table.read(since=NOON.date()).count()) == (4, 2)


def test_repeated_publish_does_not_reuse_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(serialize_events(events(*[event()] * 20)))
    assert len(set(sorted_rows(topic.read(spark), *MESSAGE_ID_COLUMNS))) == 40


def test_topic_rejects_partition_count_change(tmp_path):
    FolderTopic(str(tmp_path), partitions=3).publish(serialize_events(events(event())))
    with pytest.raises(ValueError, match="has 3 partitions"):
        FolderTopic(str(tmp_path), partitions=4).publish(
            serialize_events(events(event()))
        )


def test_file_count_depends_on_load_size_not_task_count(warehouse, settings):
    df = stored_events_df(
        *(fact(offset, time=time_from_noon(days=offset % 3)) for offset in range(600))
    ).repartition(16)
    warehouse.facts.append(df)
    assert len(list_data_files(warehouse.facts)) == 3
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    warehouse.errors.append(df)
    assert len(list_data_files(warehouse.errors)) > 1


@pytest.mark.parametrize("move", range(5))
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(warehouse, move):
    for offset in (1, 2):
        warehouse.facts.append(stored_events_df(fact(offset)), f"load-{offset}")
    with crash_at_move(move):
        compact_closed_partitions(warehouse.facts, time_from_noon(days=1).date())
    assert sorted_rows(warehouse.facts.read(), "kafka_offset") == [(1,), (2,)]
    compact_closed_partitions(warehouse.facts, time_from_noon(days=1).date())
    warehouse.facts.append(stored_events_df(fact(2)), "load-2")
    assert sorted_rows(
        warehouse.spark.read.parquet(warehouse.facts.path), "kafka_offset"
    ) == [(1,), (2,)]
    assert len(warehouse.facts.read().inputFiles()) == 1
    assert (
        compact_closed_partitions(warehouse.facts, time_from_noon(days=1).date()) == []
    )


@pytest.mark.parametrize("move", range(4))
def test_interrupted_upsert_does_not_lose_rows(warehouse, move):
    def upsert(row):
        warehouse.serving(LATEST_METRICS).merge(
            metric_updates_df(row),
            lambda existing_df, updates_df: existing_df.union(updates_df).distinct(),
        )

    upsert(make_metric_update(1, 1, 1))
    with crash_at_move(move):
        upsert(make_metric_update(2, 1, 1))
    assert sorted_rows(warehouse.serving(LATEST_METRICS).read(), "batch_id") in (
        [(1,)],
        [(1,), (2,)],
    )
    upsert(make_metric_update(2, 1, 1))
    assert sorted_rows(warehouse.serving(LATEST_METRICS).read(), "batch_id") == [
        (1,),
        (2,),
    ]


def test_upsert_deletes_own_stale_versions_and_archives_those_of_other_runs(warehouse):
    warehouse.serving(LATEST_METRICS).replace(
        metric_updates_df(make_metric_update(1, 1, 1))
    )
    table = warehouse.serving(LATEST_METRICS)
    [original_file] = list_data_files(table)
    for batch_id in (2, 3, 4):
        table.replace(metric_updates_df(make_metric_update(batch_id, 1, 1)))
    assert len(list_data_files(table)) == 2 and original_file.name in {
        path.name for path in list_data_files(table)
    }
    assert sorted_rows(table.read(), "batch_id") == [(4,)]


def test_cluster_without_executors_uses_default_shuffle_partitions():
    session = mock.Mock(
        **{"sparkContext.master": "yarn", "sparkContext.defaultParallelism": 2}
    )
    session.conf.get.side_effect = lambda key, default="200": default
    assert get_shuffle_partitions(session) == 200


def test_kafka_topic_passes_options_and_maps_columns(spark):
    topic = KafkaTopic("broker.example:9092", "sales", {"startingOffsets": "earliest"})
    sent_df = messages_df(make_message(3, event(), message_key=b"O1"))
    kafka_df = sent_df.toDF("key", "value", "topic", "partition", "offset", "timestamp")
    with mock.patch.object(DataStreamReader, "format") as reader:
        reader.return_value.options.return_value.load.return_value = kafka_df
        assert_results_equal(topic.read_stream(spark), sent_df)
    reader.assert_called_once_with("kafka")
    expected_options = {
        "subscribe": "sales",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert (
        expected_options.items() <= reader.return_value.options.call_args.kwargs.items()
    )

    with mock.patch.object(DataFrameWriter, "format") as writer:
        topic.publish(sent_df)
    expected_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "sales",
        "kafka.acks": "all",
    }
    assert (
        expected_options.items()
        <= writer.return_value.mode.return_value.options.call_args.kwargs.items()
    )


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_materialization_chain_keeps_only_latest_result_and_survives_failed_step(spark):
    input_df = workspace.materialize(spark.range(3), "given")
    intermediate_dfs = []
    chain = workspace.MaterializationChain()

    def double_ids(df):
        intermediate_dfs.append(
            workspace.materialize(df.selectExpr("id * 2 AS id"), "doubled")
        )
        return intermediate_dfs[-1]

    first_df = chain.advance(lambda: double_ids(input_df), "first")
    with pytest.raises(ZeroDivisionError):
        chain.advance(lambda: 1 / 0, "failed")
    second_df = chain.advance(lambda: double_ids(first_df), "second")
    assert sorted(row.id for row in second_df.collect()) == [0, 4, 8]
    exists = [
        files.path_exists(spark, df.inputFiles()[0])
        for df in (input_df, *intermediate_dfs, first_df, second_df)
    ]
    assert exists == [True, False, False, False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)


def test_file_size_check_handles_special_characters_in_path(spark, tmp_path):
    folder = tmp_path / "10% off + more"
    spark.range(9).write.parquet(str(folder))
    total_bytes = sum(path.stat().st_size for path in folder.glob("*.parquet"))
    uris = spark.read.parquet(str(folder)).inputFiles()
    assert files.files_fit_within_size(spark, uris, total_bytes)
    assert not files.files_fit_within_size(spark, uris, total_bytes - 1)


def test_create_temp_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_temp_folder(spark, str(tmp_path))
