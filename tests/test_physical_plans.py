"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_results_equal, run_spec_query
from tillstream.operators import lookups
from tillstream.operators.messages import parse_events
from tillstream.operators.quality import judge_events, filter_valid_events
from tillstream.operators.rings import build_customer_edges
from tillstream.plans import analysis, dashboard, events, marts, monitoring
from tillstream.plans.calendar import PERIOD_END
from tillstream.plans.index import discover_plans
from tillstream.sources.warehouse import Warehouse
from tillstream.sources.workspace import materialize

REPORTS = [
    name
    for name, plan in discover_plans().items()
    if plan.__module__
    in (analysis.__name__, dashboard.__name__, marts.__name__, monitoring.__name__)
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    spark, data_dir, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(discover_plans()[name](spark, data_dir))
    )


def test_validity_filter_does_not_reparse_json(spark, data_dir, plan_of):
    parsed_df = parse_events(Warehouse(spark, data_dir).read_messages())
    plan = plan_of(filter_valid_events(judge_events(parsed_df)))
    assert plan.count("from_json(") == plan_of(parsed_df).count("from_json(")
    assert len(re.findall(r"from_json\((?:StructField\([^)]*\), ){17}", plan)) == 1


def test_minute_window_does_not_reparse_event_time(spark, data_dir, plan_of):
    assert (
        plan_of(events.rebuild_minute_metrics(spark, data_dir)).count(
            "overlay(event_time"
        )
        == 1
    )


def test_time_and_slicer_filters_are_pushed_down(spark, data_dir, plan_of):
    summary_plan = plan_of(marts.business_summary(spark, data_dir, PERIOD_END))
    assert (
        "GreaterThanOrEqual(event_timestamp" in summary_plan
        and "GreaterThanOrEqual(window_end" in summary_plan
    )
    assert "EqualTo(currency,USD)" in plan_of(dashboard.kpi_cards(spark, data_dir))


def test_chart_query_prunes_columns_and_avoids_sort(spark, data_dir, plan_of):
    plan = plan_of(dashboard.orders_by_channel(spark, data_dir))
    assert "gross_sales" not in plan and "Sort" not in plan


def test_customer_edges_apply_window_group_limit_before_shuffle(
    spark, data_dir, plan_of
):
    assert "row_number(), 21, Partial" in plan_of(
        build_customer_edges(Warehouse(spark, data_dir).read_events())
    )


def test_simple_validity_predicates_are_pushed_down(spark, data_dir, plan_of):
    assert "GreaterThan(quantity,0)" in plan_of(
        events.rebuild_minute_metrics(spark, data_dir)
    )


def test_lookup_is_broadcast_based_on_measured_size(spark, data_dir, plan_of, request):
    assert "BroadcastHashJoin" in plan_of(analysis.price_outliers(spark, data_dir))
    request.getfixturevalue("no_broadcasts")
    assert "BroadcastHashJoin" not in plan_of(analysis.price_outliers(spark, data_dir))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salting_distributes_hot_and_null_keys_without_changing_results(
    spark, no_broadcasts, how
):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = materialize(
        spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value"), "lookup"
    )
    joined_df = lookups.join_lookup(skewed_df, lookup_df, ["key"], how)
    assert_results_equal(joined_df, skewed_df.join(lookup_df, "key", how))
    task_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key", "task")
        .count()
    )
    assert task_counts_df.agg(F.max("count")).first()[0] <= 10_000 / 2


def test_only_hot_keys_are_salted_with_buckets_proportional_to_frequency(
    spark, settings
):
    settings({"spark.sql.shuffle.partitions": "400"})
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 IN (1, 2) THEN -2 ELSE id END AS key"
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(key_expr)
    assert sorted(lookups.compute_salt_bucket_counts(skewed_df, ["key"]).values()) == [
        11,
        400,
    ]
    assert (
        lookups.compute_salt_bucket_counts(skewed_df.filter("key > 0"), ["key"]) == {}
    )
    assert (
        lookups.compute_salt_bucket_counts(skewed_df.filter("key IS NULL"), ["key"])
        == {}
    )


@pytest.mark.parametrize(
    "name",
    [
        "price_outliers",
        "duplicate_event_report",
        "unexplained_anomalies",
        "anomaly_recent_context",
        "linked_customer_groups",
    ],
)
def test_results_match_spec_with_broadcast_disabled(
    spark, data_dir, plan_of, no_broadcasts, name
):
    result_df = discover_plans()[name](spark, data_dir)
    assert "_salt" in plan_of(result_df)
    assert_results_equal(result_df, run_spec_query(name, data_dir))


def test_outlier_scores_match_between_salted_and_broadcast_joins(
    spark, data_dir, plan_of, request
):
    broadcast_result = discover_plans()["learn_outlier_scores"](
        spark, data_dir
    ).toArrow()
    request.getfixturevalue("no_broadcasts")
    salted_df = discover_plans()["learn_outlier_scores"](spark, data_dir)
    assert "_salt" in plan_of(salted_df)
    assert_results_equal(salted_df, broadcast_result)
