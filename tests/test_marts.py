import pytest

from tests.building import (
    NOON,
    time_from_noon,
    error,
    fact,
    make_insight,
    insights,
    stored_events_df,
    make_metric_update,
    metric_updates_df,
)
from tests.comparing import sorted_rows
from tillstream.operators import dashboard, marts
from tillstream.operators.metrics import get_latest_metrics, compute_minute_metrics


def test_minute_windows_are_half_open_and_averages_round_half_up():
    facts_df = stored_events_df(
        fact(amount=0.01),
        fact(
            amount=0.02,
            time=time_from_noon(seconds=59, microseconds=999_999),
            customer_id=None,
            anomaly_reason="x",
        ),
        fact(amount=5, time=time_from_noon(minutes=1)),
        fact(time=None),
    )
    assert sorted_rows(
        compute_minute_metrics(facts_df, exact_customers=True).drop(
            "sales_channel", "category", "currency"
        )
    ) == [
        (NOON, time_from_noon(minutes=1), 2, 0.03, 0.02, 1, 1),
        (time_from_noon(minutes=1), time_from_noon(minutes=2), 1, 5.0, 5.0, 1, 0),
    ]


def test_metrics_are_deduplicated_to_latest_version_per_group():
    updates_df = metric_updates_df(
        make_metric_update(2, 2, 150),
        make_metric_update(1, 1, 100),
        make_metric_update(2, 2, 150),
        make_metric_update(1, 1, 7, currency=None),
    )
    assert sorted_rows(
        get_latest_metrics(updates_df), "currency", "order_count", "gross_sales"
    ) == [(None, 1, 7), ("USD", 2, 150)]


def test_kpis_include_window_ending_at_cutoff_and_future_windows():
    updates_df = metric_updates_df(
        make_metric_update(1, 9, 900, time_from_noon(minutes=-62)),
        make_metric_update(1, 1, 10, time_from_noon(minutes=-61)),
        make_metric_update(1, 3, 90, time_from_noon(hours=2)),
    )
    assert sorted_rows(marts.realtime_kpis(updates_df, NOON)) == [
        (time_from_noon(hours=2, minutes=1), 4, 100.0, 20.0, 0, 25.0)
    ]


def test_kpis_default_to_current_time():
    assert sorted_rows(
        marts.realtime_kpis(metric_updates_df(make_metric_update(1, 1, 10)))
    ) == [(None,) * 6]


def test_business_summary_with_no_orders():
    expected_text = (
        "In the last hour, the platform processed 0 orders with total sales of 0.00. Average order value was 0.00. "
        "The top category was n/a and the leading channel was n/a. Detected anomaly count was 0."
    )
    summary_df = marts.business_summary(stored_events_df(), metric_updates_df(), NOON)
    assert sorted_rows(summary_df) == [
        (NOON, expected_text, 0, None, None, 0, None, None)
    ]


def test_null_dimension_can_rank_first_but_sorts_last_on_ties():
    updates_df = metric_updates_df(
        make_metric_update(1, 1, 10, category=None, sales_channel=None),
        make_metric_update(1, 1, 10, category="b", sales_channel=None),
        make_metric_update(1, 1, 10, category="a"),
    )
    assert sorted_rows(
        marts.totals_with_leaders(stored_events_df(), updates_df, NOON),
        "top_category",
        "top_channel",
    ) == [("a", None)]
    assert sorted_rows(marts.top_seller(updates_df, "sales_channel", NOON)) == [
        (None, 20.0)
    ]
    ranks_df = marts.last_hour_leaders(updates_df, NOON).filter(
        "dimension = 'category'"
    )
    assert sorted_rows(ranks_df, "sales_rank", "member") == [
        (1, "a"),
        (2, "b"),
        (3, None),
    ]


def test_hourly_window_start_is_inclusive():
    facts_df = stored_events_df(
        fact(amount=1, time=time_from_noon(hours=-2, microseconds=-1)),
        fact(amount=2, time=time_from_noon(hours=-2), currency="EUR"),
        fact(amount=4, time=time_from_noon(hours=-1)),
    )
    by_currency_df = marts.last_hour_by_currency(facts_df, NOON)
    assert sorted_rows(by_currency_df) == [
        ("EUR", 0, 0, None, 0, 1, 2),
        ("USD", 1, 4, 4, 0, 0, 0),
    ]


def test_sales_change_is_relative_to_previous_clock_hour():
    facts_df = stored_events_df(
        fact(amount=10),
        fact(amount=4, time=time_from_noon(hours=1), category="a"),
        fact(amount=3, time=time_from_noon(hours=3)),
    )
    assert sorted_rows(
        marts.hourly_summary_history(facts_df),
        "hour_start",
        "top_category",
        "sales_change",
    ) == [
        (NOON, "toys", 10),
        (time_from_noon(hours=1), "a", -6),
        (time_from_noon(hours=3), "toys", 3),
    ]


def test_anomaly_view_includes_all_errors_and_only_flagged_facts():
    anomalies_df = marts.anomaly_events(
        stored_events_df(fact(), fact(anomaly_reason="big")),
        stored_events_df(error(), error()),
    )
    assert sorted_rows(anomalies_df, "anomaly_reason") == [(None,), (None,), ("big",)]


def test_latest_insights_break_ties_with_nulls_last():
    insights_df = insights(
        make_insight("1"),
        make_insight("2", order_id="B"),
        make_insight("3", order_id="A", generated_at=time_from_noon(hours=-1)),
    )
    assert [
        row.order_id for row in marts.latest_insights(insights_df, limit=2).collect()
    ] == ["B", None]


def test_slicers_match_exactly_and_unknown_slicers_are_rejected():
    updates_df = metric_updates_df(
        make_metric_update(1, 2, 10),
        make_metric_update(1, 1, 99, currency="usd"),
        make_metric_update(1, 1, 99, currency=None),
    )
    assert sorted_rows(dashboard.kpi_cards(updates_df, {"currency": ["USD"]})) == [
        (10.0, 2, 5.0, 0)
    ]
    assert sorted_rows(dashboard.kpi_cards(updates_df, {"currency": []})) == [
        (None,) * 4
    ]
    with pytest.raises(ValueError, match="unknown slicers"):
        dashboard.kpi_cards(updates_df, {"batch_id": ["1"]})


def test_cube_distinguishes_totals_from_null_dimension_values():
    cube_df = dashboard.kpi_slicer_totals(
        metric_updates_df(
            make_metric_update(1, 1, 10), make_metric_update(1, 0, 0, currency=None)
        )
    )
    by_currency_df = cube_df.filter(
        "all_channels AND all_categories AND currency IS NULL"
    )
    assert sorted_rows(
        by_currency_df, "all_currencies", "order_count", "avg_order_value"
    ) == [(False, 0, None), (True, 1, 10)]
