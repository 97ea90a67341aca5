import json
import os
import uuid
from datetime import UTC, datetime

import pytest

from tests.building import (
    NOON,
    time_from_noon,
    error,
    event,
    events,
    fact,
    stored_events_df,
    make_metric_update,
    metric_updates_df,
)
from tests.comparing import assert_results_equal, sorted_rows, run_spec_query
from tests.failing import crash_at_move
from tillstream.jobs import maintenance, setup
from tillstream.jobs.backfill import backfill_event_files
from tillstream.jobs.compaction import compact_closed_partitions
from tillstream.jobs.end_to_end import IncompleteLoadError, run_end_to_end
from tillstream.operators import marts
from tillstream.operators.messages import serialize_events
from tillstream.plans import closing
from tillstream.plans.calendar import PERIOD_END
from tillstream.plans.index import discover_plans
from tillstream.rules import Rules
from tillstream.schemas import LINEAGE_COLUMNS
from tillstream.sources.event_files import EventFiles
from tillstream.sources.topics import FolderTopic
from tillstream.sources.warehouse import Warehouse


@pytest.fixture
def namespaces():
    suffix = uuid.uuid4().hex
    return setup.Namespaces(f"curated_{suffix}", f"marts_{suffix}")


def test_setup_is_idempotent_and_views_and_plans_match_specs(
    spark, data_dir, tmp_path, namespaces
):
    files_per_run = []
    for _ in range(2):
        warehouse = setup.set_up_warehouse(spark, str(tmp_path), namespaces, PERIOD_END)
        setup.load_once(Warehouse(spark, data_dir), warehouse)
        files_per_run.append(set(tmp_path.rglob("part-*")))
    assert files_per_run[0] == files_per_run[1]
    for name in setup.VIEWS:
        assert_results_equal(
            spark.table(f"{namespaces.marts}.{name}"), run_spec_query(name, data_dir)
        )
        assert_results_equal(
            (discover_plans() | discover_plans([closing]))[name](spark, str(tmp_path)),
            run_spec_query(name, data_dir),
        )


def test_views_use_current_time_and_include_loads_before_and_after_setup(
    spark, warehouse, namespaces
):
    now = datetime.now(UTC)
    warehouse.facts.append(stored_events_df(fact(time=NOON), fact(time=None)))
    registered_warehouse = setup.set_up_warehouse(spark, warehouse.folder, namespaces)
    summary_view = f"{namespaces.marts}.business_summary"
    no_sales_summary_df = marts.business_summary(
        stored_events_df(), metric_updates_df()
    )
    assert_results_equal(
        spark.table(summary_view).drop("generated_at"),
        no_sales_summary_df.drop("generated_at"),
    )
    registered_warehouse.facts.append(stored_events_df(fact(time=now), fact(time=None)))
    assert spark.table(summary_view).first().total_orders == 1
    assert spark.table(f"{namespaces.curated}.fact_events").count() == 4
    assert (
        discover_plans()["hourly_totals"](spark, warehouse.folder).first().total_orders
        == 1
    )

    registered_warehouse.facts.append(stored_events_df(fact(time=NOON)))
    compact_closed_partitions(registered_warehouse.facts, now.date())
    assert spark.table(f"{namespaces.curated}.fact_events").count() == 5
    assert spark.sql(f"SHOW PARTITIONS {namespaces.curated}.fact_events").count() == 4


def test_setup_rejects_namespace_registered_at_another_location(
    spark, tmp_path, namespaces
):
    for _ in range(2):
        setup.set_up_warehouse(spark, str(tmp_path / "the shop's tables"), namespaces)
    with pytest.raises(ValueError, match="already registered"):
        setup.set_up_warehouse(spark, str(tmp_path / "other"), namespaces)


def test_namespaces_reject_sql_injection():
    with pytest.raises(ValueError, match="plain database name"):
        setup.Namespaces(curated="a; DROP TABLE b")


def test_end_to_end_is_idempotent_and_detects_unexpected_rows(
    spark, warehouse, tmp_path, namespaces
):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.publish(
        serialize_events(events(event(), event(6000), event(event_time=None), {}, {}))
    )

    def run_pipeline():
        return sorted_rows(
            run_end_to_end(
                spark,
                topic,
                warehouse.folder,
                str(tmp_path / "checkpoints"),
                namespaces,
            )
        )

    assert run_pipeline() == run_pipeline() == [(3, 2, 2, 6020.0, 3, 2)]
    warehouse.facts.append(stored_events_df(fact()))
    with pytest.raises(IncompleteLoadError):
        run_pipeline()


def test_backfill_loads_each_line_once_with_stable_offsets_across_split_sizes(
    warehouse, tmp_path, settings
):
    folder = tmp_path / "10% [off]" / "march"
    folder.mkdir(parents=True)
    for name in "ab":
        (folder / name).write_text(
            "\n".join(
                json.dumps(event(order_id=str(line_index))) for line_index in range(40)
            )
        )
    settings({"spark.sql.files.maxPartitionBytes": "3000"})
    with crash_at_move(1):
        backfill_event_files(EventFiles(str(folder)), warehouse, files_per_batch=1)
    for split_bytes, input_dir in (("7000", folder), ("1000", folder.parent)):
        settings({"spark.sql.files.maxPartitionBytes": split_bytes})
        backfill_event_files(EventFiles(str(input_dir)), warehouse)
    loaded_rows = sorted_rows(warehouse.facts.read(), "kafka_offset", "order_id")
    assert loaded_rows == [
        (line_index, str(line_index)) for line_index in range(40) for _ in "ab"
    ]


def test_metric_compaction_is_idempotent(spark, tmp_path):
    first_target, second_target = (
        Warehouse(spark, str(tmp_path / name)).metrics for name in ("once", "twice")
    )
    report_df = maintenance.compact_metrics(
        metric_updates_df(
            make_metric_update(1, 1, 100),
            make_metric_update(2, 2, 150),
            make_metric_update(2, 2, 150),
        ),
        first_target,
    )
    assert sorted_rows(report_df) == [(NOON.date(), 3, 1, 5, 2, 400.0, 150.0)]
    maintenance.compact_metrics(first_target.read(), second_target)
    assert_results_equal(
        second_target.read(), metric_updates_df(make_metric_update(2, 2, 150))
    )


def test_deduplication_preserves_first_loaded_rows_and_rows_without_lineage(
    spark, warehouse, tmp_path
):
    expected_rows = [
        fact(1, 30, batch_id=2),
        fact(2),
        fact(1, topic="other"),
        *[fact(**dict.fromkeys(LINEAGE_COLUMNS))] * 2,
    ]
    warehouse.facts.append(
        stored_events_df(
            *expected_rows, fact(1, 30, batch_id=2), fact(1, 10, batch_id=7)
        )
    )
    warehouse.errors.append(stored_events_df(error(1)))
    target_warehouse = Warehouse(spark, str(tmp_path / "cleaned"))
    assert sorted_rows(maintenance.dedupe_loads(warehouse, target_warehouse)) == [
        ("fact_events", "sales", 0, 1, 2, 2, 7)
    ]
    assert_results_equal(
        target_warehouse.facts.read(), stored_events_df(*expected_rows)
    )
    assert_results_equal(target_warehouse.errors.read(), stored_events_df(error(1)))


def test_reprocessing_recovers_each_valid_message_once(spark, warehouse, tmp_path):
    unrecoverable_error = error(3, 30_000)
    errors_df = stored_events_df(
        error(1, 12_000, batch_id=4),
        error(1, 15_000, batch_id=2),
        error(2),
        unrecoverable_error,
    )
    warehouse.facts.append(stored_events_df(fact(2)))
    rules = Rules(max_order_amount=25_000)
    recovered_df = maintenance.reprocess_errors(
        errors_df, warehouse.facts, warehouse.errors, rules
    )
    expected_fact = fact(1, 15_000, batch_id=2, anomaly_reason="high_value_order")
    assert_results_equal(
        recovered_df.drop("ingestion_timestamp"),
        stored_events_df(expected_fact).drop("ingestion_timestamp"),
    )
    second_target = Warehouse(spark, str(tmp_path / "second")).errors
    assert maintenance.reprocess_errors(
        errors_df, warehouse.facts, second_target, rules
    ).isEmpty()
    assert_results_equal(second_target.read(), stored_events_df(unrecoverable_error))
    assert_results_equal(
        warehouse.facts.read(), stored_events_df(fact(2)).union(recovered_df)
    )
    assert_results_equal(warehouse.errors.read(), stored_events_df(unrecoverable_error))


def test_errors_without_lineage_are_recovered_once(spark, warehouse, tmp_path):
    null_lineage = dict.fromkeys(LINEAGE_COLUMNS)
    errors_df = stored_events_df(
        *[error(amount=12_000, **null_lineage)] * 2,
        error(amount=30_000, **null_lineage),
    )
    warehouse.facts.append(stored_events_df(fact(**null_lineage)))
    for run_index, expected_count in enumerate((2, 0)):
        remaining_errors = Warehouse(spark, str(tmp_path / str(run_index))).errors
        assert (
            maintenance.reprocess_errors(
                errors_df, warehouse.facts, remaining_errors, Rules(25_000)
            ).count()
            == expected_count
        )
        assert sorted_rows(remaining_errors.read(), "order_amount") == [(30_000,)]
