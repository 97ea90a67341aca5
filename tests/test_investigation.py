"""Test operators that use custom algorithms against brute-force references on data with hot keys, ties and nulls."""

import math
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tests.building import (
    time_from_noon,
    error,
    event,
    events,
    fact,
    create_df,
    make_insight,
    insights,
    stored_events_df,
)
from tests.comparing import sorted_rows
from tillstream.operators import investigation
from tillstream.operators.calibration import calibrate_amount_limits
from tillstream.operators.components import connected_components
from tillstream.operators.grouping import compute_prefix_aggregates
from tillstream.operators.incidents import cluster_similar_anomalies
from tillstream.operators.rings import linked_customer_groups
from tillstream.plans import analysis, marts
from tillstream.schemas import build_schema


@pytest.mark.parametrize(("aggregate", "in_python"), [(F.sum, sum), (F.max, max)])
def test_prefix_aggregates_are_correct_across_block_boundaries(aggregate, in_python):
    rng = random.Random(2)
    rows = [
        (key, position, rng.randint(-9, 9))
        for key in (None, "a")
        for position in rng.sample(range(-40, 40), 25)
    ]
    schema = build_schema(key=StringType(), place=LongType(), value=LongType())
    df = create_df(schema, (dict(zip(schema.names, row, strict=True)) for row in rows))
    result = sorted_rows(
        compute_prefix_aggregates(
            df, ["key"], "place", ["value"], aggregate, block_size=4
        )
    )
    assert len(result) == len(rows)
    for key, position, _, prefix_aggregate in result:
        preceding = [
            value
            for other_key, other_position, value in rows
            if other_key == key and other_position < position
        ]
        assert prefix_aggregate == (in_python(preceding) if preceding else None)


def test_recent_context_matches_full_scan_of_facts():
    rng = random.Random(3)
    timestamps = [
        time_from_noon(days=d, hours=h, microseconds=m)
        for d in (0, 7)
        for h in (0, 1)
        for m in (-1, 0, 1)
    ]
    rows = [
        fact(
            amount=rng.randint(1, 9999) / 100,
            time=rng.choice([*timestamps, None]),
            order_id=str(i),
            customer_id=rng.choice(["guest", "guest", "", None]),
            category=rng.choice(["toys", "toys", "guest", None]),
            currency=rng.choice(["USD", "USD", "usd", None]),
        )
        for i in range(150)
    ]

    def get_window_stats(anomaly, key_column, lookback):
        if None in (
            anomaly[key_column],
            anomaly["currency"],
            anomaly["event_timestamp"],
        ):
            return 0, None
        amounts = [
            row["order_amount"]
            for row in rows
            if (row[key_column], row["currency"])
            == (anomaly[key_column], anomaly["currency"])
            and row["event_timestamp"]
            and timedelta(0)
            < anomaly["event_timestamp"] - row["event_timestamp"]
            <= lookback
        ]
        return len(amounts), statistics.fmean(amounts) if amounts else None

    context = sorted_rows(
        investigation.anomaly_recent_context(
            stored_events_df(*rows, *rows[:10]), stored_events_df(*rows)
        )
    )
    assert len(context) == 160
    for row in context:
        anomaly = rows[int(row[1])]
        expected = get_window_stats(
            anomaly, "customer_id", timedelta(days=7)
        ) + get_window_stats(anomaly, "category", timedelta(hours=1))
        assert row[6:] == pytest.approx(expected)


def test_flags_spikes_above_three_times_trailing_24h_mean():
    anomalies_df = stored_events_df(
        *[error()] * 24,
        *[error(time=time_from_noon(hours=24))] * 3,
        *[error(time=time_from_noon(hours=25))] * 3,
    )
    assert sorted_rows(
        investigation.anomaly_trend_spikes(anomalies_df).drop("anomaly_reason")
    ) == [
        (time_from_noon(), 24, 0.0, True),
        (time_from_noon(hours=24), 3, 1.0, False),
        (time_from_noon(hours=25), 3, 0.125, True),
    ]


def test_medians_are_exact():
    rng = random.Random(4)
    prices = {
        f"P{size}": [rng.randint(1, 6) for _ in range(size)] for size in range(1, 25)
    }
    events_df = events(
        *(
            event(cents / 100, product_id=product)
            for product, values in prices.items()
            for cents in values
        )
    )
    expected = sorted(
        (product, len(values), statistics.median(values))
        for product, values in prices.items()
    )
    assert sorted_rows(investigation.compute_median_prices(events_df)) == expected


def test_price_outliers_use_inclusive_thresholds_and_skip_invalid_prices():
    prices = [2, 2.01, 10, 10, 10, 49.99, 50, 0, -5, None, math.inf, math.nan]
    events_df = events(
        *map(event, prices), event(1, product_id="rare"), event(900, product_id="rare")
    )
    outliers = sorted_rows(
        investigation.price_outliers(events_df),
        "unit_price",
        "median_price",
        "direction",
    )
    assert outliers == [(2, 10, "low"), (50, 10, "high")]


def test_riskiest_customers_breaks_ties_by_id_and_skips_missing_ids():
    insights_df = insights(
        *(
            make_insight(str(i), customer_id=customer_id)
            for i, customer_id in enumerate(["b", "a", "c", "", "", None, None])
        )
    )
    facts_df = stored_events_df(
        fact(customer_id="b"), fact(customer_id="b"), fact(customer_id="c")
    )
    assert sorted_rows(
        investigation.riskiest_customers(insights_df, facts_df, limit=2)
    ) == [
        ("a", 1, 1, 0, 35, 0, 0.0),
        ("b", 2, 1, 0, 35, 2, 40.0),
    ]
    with pytest.raises(ValueError, match="at most"):
        investigation.riskiest_customers(insights_df, facts_df, limit=10**7)


def reference_sigma_clip(cents):
    inliers, iterations = cents, 0
    while True:
        limit = math.floor(
            statistics.mean(inliers) + 3 * statistics.pstdev(inliers) + 0.5
        )
        if max(inliers) <= limit:
            return (
                len(cents),
                len(inliers),
                statistics.mean(inliers) / 100,
                limit / 100,
                iterations,
            )
        inliers, iterations = [
            value for value in inliers if value <= limit
        ], iterations + 1


@pytest.mark.parametrize("amounts_per_page", [4096, 16])
def test_calibration_matches_iterative_sigma_clipping(amounts_per_page):
    rng = random.Random(5)
    amounts = {
        None: [int(rng.lognormvariate(7, 1.2)) for _ in range(400)],
        "ladder": [100] * 60 + [3**power for power in range(5, 21)],
        "one": [1234],
        "equal": [700] * 5,
        "refunds": [-500] * 30 + [-499, 40],
    }
    facts_df = stored_events_df(
        *(
            fact(amount=cents / 100, category=category)
            for category, values in amounts.items()
            for cents in values
        )
    )
    result = sorted_rows(
        calibrate_amount_limits(facts_df, amounts_per_page=amounts_per_page)
    )
    assert {row[0]: row[2:] for row in result} == {
        category: pytest.approx(reference_sigma_clip(values))
        for category, values in amounts.items()
    }
    assert reference_sigma_clip(amounts["ladder"])[-1] > 10


@pytest.mark.parametrize("edges_per_task", [1000, 120])
def test_connected_components_on_chain_star_and_random_graphs(edges_per_task):
    rng = random.Random(6)
    edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(300)] + [
        ("hub", f"spoke{n}") for n in range(250)
    ]
    edges += [(f"n{rng.randrange(200)}", f"m{rng.randrange(200)}") for _ in range(200)]
    edges_df = create_df(
        build_schema(left=StringType(), right=StringType()),
        ({"left": a, "right": b} for a, b in edges),
    )

    expected = []
    for edge in edges:
        overlapping = [group for group in expected if group & set(edge)]
        expected = [group for group in expected if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    components = (
        connected_components(edges_df, edges_per_task)
        .groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    )
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, expected)
    )


def test_links_customers_transitively_but_ignores_widely_shared_identifiers():
    def make_customer_event(customer_id, email=None, ip_address=None, **overrides):
        return event(
            customer_id=customer_id,
            customer_email=email,
            ip_address=ip_address,
            **overrides,
        )

    events_df = events(
        make_customer_event("c", " Home@Shop.example", quantity=20),
        make_customer_event("b", "home@shop.example", "192.0.2.7"),
        *[make_customer_event("a", "", "192.0.2.7", amount=5000)] * 2,
        make_customer_event("mixed-up", "192.0.2.7", ""),
        make_customer_event("", "home@shop.example", "203.0.113.1"),
        *(make_customer_event(f"family{n}", " ", "203.0.113.1") for n in range(3)),
        *(make_customer_event(f"office{n}", None, "203.0.113.2") for n in range(4)),
    )
    assert sorted_rows(linked_customer_groups(events_df, max_sharers=3)) == [
        *((customer_id, "a", 3, 3) for customer_id in "abc"),
        *((f"family{n}", "family0", 3, 0) for n in range(3)),
        ("mixed-up", "mixed-up", 1, 0),
        *((f"office{n}", f"office{n}", 1, 0) for n in range(4)),
    ]


def test_error_burst_is_one_surge_but_traffic_peaks_and_replays_are_background():
    traffic = {hour: 400 if hour == 20 else 20 for hour in range(24)}
    facts_df = stored_events_df(
        *(
            fact(time=time_from_noon(hours=hour))
            for hour, count in traffic.items()
            for _ in range(count)
        )
    )
    background = [
        error(time=time_from_noon(hours=hour, seconds=n))
        for hour, count in traffic.items()
        for n in range(count // 20)
    ]
    surge = [
        error(time=time_from_noon(hours=5, minutes=minute))
        for minute in range(0, 120, 2)
    ]
    replayed = [error(time=time_from_noon(hours=12))] * 50
    errors_df = stored_events_df(
        *background, *surge, *replayed, error(time=None, source_system="app")
    )
    incidents_df = cluster_similar_anomalies(facts_df, errors_df)
    assert sorted_rows(
        incidents_df,
        "source_system",
        "kind",
        "failed_checks",
        "first_time",
        "last_time",
        "anomaly_count",
    ) == [
        ("app", "background", "amount failed", None, None, 1),
        (
            "till",
            "background",
            "amount failed",
            time_from_noon(),
            time_from_noon(hours=23),
            41 + 50,
        ),
        (
            "till",
            "surge",
            "amount failed",
            time_from_noon(hours=5),
            time_from_noon(hours=6, minutes=58),
            62,
        ),
    ]


def test_incidents_count_each_anomaly_exactly_once(spark, data_dir):
    incidents = analysis.cluster_similar_anomalies(spark, data_dir).collect()
    anomaly_count = marts.anomaly_events(spark, data_dir).count()
    assert sum(incident.anomaly_count for incident in incidents) == anomaly_count
    assert (
        len({incident.incident_id for incident in incidents})
        == len(incidents)
        < anomaly_count / 3
    )
