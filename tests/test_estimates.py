"""Test that sketches stay within their error bounds and models outperform naive baselines on held-out data."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.building import (
    NOON,
    time_from_noon,
    event,
    events,
    fact,
    reviews,
    stored_events_df,
)
from tests.comparing import assert_results_equal, sorted_rows, run_spec_query
from tillstream.jobs.customer_sketches import CUSTOMER_SKETCHES, store_customer_sketches
from tillstream.learning import forecast, fraud, outliers
from tillstream.operators import sketches
from tillstream.plans import estimates
from tillstream.plans.calendar import FRAUD_TEST_FROM
from tillstream.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Warehouse(spark, str(data_root / "sf0.1"))


def area_under_roc(labelled_scores):
    negatives = sorted(score for label, score in labelled_scores if not label)
    doubled_ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for label, score in labelled_scores
        if label
    ]
    return statistics.fmean(doubled_ranks) / (2 * len(negatives))


def assert_quantiles(values, probabilities, quantiles):
    values = sorted(values)
    rank_tolerance = 1 + 0.002 * len(values)
    assert list(quantiles) == sorted(quantiles)
    for probability, quantile in zip(probabilities, quantiles, strict=True):
        min_rank = bisect_left(values, quantile) + 1
        max_rank = bisect_right(values, quantile)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= probability * len(values)
            <= max_rank + rank_tolerance
        )


def test_unique_customers_at_every_grain(spark, tables):
    customers_by_group = defaultdict(list)
    for event_time, channel, customer in sorted_rows(
        tables.facts.read(), "event_timestamp", "sales_channel", "customer_id"
    ):
        if event_time:
            hour = event_time.replace(minute=0, second=0, microsecond=0)
            for period in (
                ("hour", hour),
                ("day", hour.replace(hour=0)),
                ("all", None),
            ):
                customers_by_group[(*period, channel)].append(customer)
    result = {
        row[:3]: row[3:]
        for row in sorted_rows(estimates.approx_unique_customers(spark, tables.folder))
    }
    assert result.keys() == customers_by_group.keys()
    for period, customers in customers_by_group.items():
        assert result[period] == (
            len(customers),
            pytest.approx(len(set(customers) - {None}), rel=0.06),
        )


def test_sketches_refresh_incrementally_from_start_date(warehouse):
    table = warehouse.serving(CUSTOMER_SKETCHES)
    warehouse.facts.append(
        stored_events_df(
            fact(time=time_from_noon(days=-1), customer_id="a"),
            fact(time=time_from_noon(hours=-3), customer_id=None),
        )
    )
    store_customer_sketches(warehouse.facts, table)
    warehouse.facts.append(
        stored_events_df(fact(customer_id="a"), fact(customer_id="b"))
    )
    store_customer_sketches(warehouse.facts, table, since=NOON.date())
    counts_df = sketches.unique_customers(table.read()).filter("grain != 'day'")
    assert sorted_rows(
        counts_df, "period_start", "order_count", "unique_customers"
    ) == [
        (None, 4, 2),
        (time_from_noon(days=-1), 1, 1),
        (time_from_noon(hours=-3), 1, 0),
        (NOON, 2, 2),
    ]


def test_order_value_quantiles(spark, tables):
    amounts = defaultdict(list)
    for category, currency, amount in sorted_rows(
        tables.facts.read(), "category", "currency", "order_amount"
    ):
        amounts[category, currency].append(amount)
    result = sorted_rows(estimates.approx_order_value_quantiles(spark, tables.folder))
    assert {row[:2]: row[2] for row in result} == {
        group: len(values) for group, values in amounts.items()
    }
    for row in result:
        assert_quantiles(amounts[row[:2]], (0.5, 0.9, 0.99), row[3:])


def test_ingest_latency(spark, tables):
    latencies = defaultdict(list)
    for event_time, ingest_time in sorted_rows(
        tables.read_loaded(), "event_timestamp", "ingestion_timestamp"
    ):
        if event_time:
            latencies[ingest_time.replace(minute=0, second=0, microsecond=0)].append(
                (ingest_time - event_time).total_seconds()
            )
    result = sorted_rows(estimates.approx_ingest_latency(spark, tables.folder))
    assert {row[0]: row[1:3] for row in result} == {
        hour: (len(values), max(values)) for hour, values in latencies.items()
    }
    for row in result:
        assert_quantiles(latencies[row[0]], (0.5, 0.95, 0.99), row[3:])


def test_heavy_hitters_are_exact_regardless_of_partitioning(tables):
    events_df = tables.read_events()
    columns = ("customer_id", "ip_address", "product_id")
    rows = sorted_rows(events_df, *columns)
    counts = Counter(
        pair
        for row in rows
        for pair in zip(columns, row, strict=True)
        if pair[1] is not None
    )
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count * 100 >= len(rows)
    )
    assert sorted_rows(sketches.find_heavy_hitters(events_df)) == expected
    assert (
        sorted_rows(sketches.find_heavy_hitters(events_df.repartition(23, "event_id")))
        == expected
    )


def test_finds_heavy_hitter_at_threshold_followed_by_long_tail():
    events_df = events(
        *[{"customer_id": ""}] * 30, *({"customer_id": str(i)} for i in range(2970))
    )
    assert sorted_rows(sketches.find_heavy_hitters(events_df)) == [
        ("customer_id", "", 30)
    ]


@pytest.mark.parametrize(("scale", "least_auc"), [("sf0.01", 0.6), ("sf0.1", 0.72)])
def test_fraud_model_meets_min_auc_on_test_split(
    spark, data_root, tmp_path, scale, least_auc
):
    data_dir = str(data_root / scale)
    orders_df = estimates.learn_fraud_risk(spark, data_dir, model_dir=str(tmp_path))
    assert_results_equal(
        orders_df.drop("fraud_score"), run_spec_query("order_verdicts", data_dir)
    )
    assert orders_df.filter("fraud_score BETWEEN 0 AND 1").count() == orders_df.count()
    auc = area_under_roc(
        sorted_rows(orders_df.filter("data_split = 'test'"), "is_fraud", "fraud_score")
    )
    assert auc >= least_auc
    assert spark.read.json(str(tmp_path / "quality")).first().test_auc == pytest.approx(
        auc, abs=0.005
    )
    rescored_df = fraud.score_orders(
        Warehouse(spark, data_dir).read_events(), str(tmp_path)
    )
    assert_results_equal(rescored_df, orders_df.select("order_id", "fraud_score"))


def test_held_out_labels_do_not_leak_into_fraud_scores(spark, data_dir, tmp_path):
    events_df = Warehouse(spark, data_dir).read_events()
    reviews_df = Warehouse(spark, data_dir).read_reviews()
    flipped_df = reviews_df.withColumn(
        "is_fraud", F.col("is_fraud") != (F.col("reviewed_at") >= FRAUD_TEST_FROM)
    )
    first_run = fraud.train_fraud_model(
        events_df, reviews_df, FRAUD_TEST_FROM, str(tmp_path / "first")
    )
    second_run = fraud.train_fraud_model(
        events_df, flipped_df, FRAUD_TEST_FROM, str(tmp_path / "second")
    )
    assert_results_equal(
        first_run.orders.drop("is_fraud"), second_run.orders.drop("is_fraud")
    )


def test_single_class_training_gives_constant_scores(tmp_path):
    events_df = events(
        event(order_id="A"),
        event(math.inf, order_id="B"),
        {"order_id": "C"},
        {"order_id": None},
    )
    result = fraud.train_fraud_model(
        events_df,
        reviews(("A", time_from_noon(days=-1), False), ("B", NOON, True)),
        NOON,
        str(tmp_path),
    )
    assert sorted_rows(result.orders) == [
        ("A", "train", False, 1 / 3),
        ("B", "test", True, 1 / 3),
        ("C", "unreviewed", None, 1 / 3),
    ]
    assert result.test_auc is None


def test_outlier_scores_detect_large_and_mispriced_orders(spark, tables):
    columns = ("product_id", "quantity", "unit_price", "order_amount", "outlier_score")
    rows = sorted_rows(estimates.learn_outlier_scores(spark, tables.folder), *columns)
    assert len(rows) == tables.facts.read().count()
    prices = defaultdict(list)
    for product, _, price, *_ in rows:
        prices[product].append(price)
    medians = {
        product: statistics.median(values)
        for product, values in prices.items()
        if product is not None
    }
    labelled_scores = [
        (
            quantity >= 20
            or amount >= 5000
            or not 0.2 < price / medians.get(product, price) < 5,
            score,
        )
        for product, quantity, price, amount, score in rows
    ]
    assert area_under_roc(labelled_scores) >= 0.95


def test_outlier_scores_are_finite_and_ignore_anomaly_flags():
    edge_cases = [
        fact(2, math.nan, product_id=None, category=None, quantity=0),
        fact(3, math.inf, quantity=-(2**31)),
    ]
    scored_df = outliers.outlier_scores(
        stored_events_df(fact(0), fact(1, anomaly_reason="big"), *edge_cases)
    )
    scores = [
        score for _, score in sorted_rows(scored_df, "kafka_offset", "outlier_score")
    ]
    assert scores[0] == scores[1]
    assert len(scores) == 4 and all(map(math.isfinite, scores))


def test_forecast_uses_only_training_window():
    def run_forecast(*extra_rows):
        orders_df = stored_events_df(*[fact()] * 5, *extra_rows)
        return forecast.forecast_hourly_orders(
            orders_df, date(2025, 3, 9), date(2025, 3, 11)
        ).drop("actual_orders")

    assert_results_equal(
        run_forecast(
            fact(time=time_from_noon(days=-2)), fact(time=time_from_noon(hours=12))
        ),
        run_forecast(),
    )
    assert all(0 <= prediction < 5 for *_, prediction in sorted_rows(run_forecast()))
