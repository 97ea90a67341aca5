import random
from itertools import pairwise

from tests.building import (
    NOON,
    time_from_noon,
    error,
    event,
    events,
    fact,
    make_message,
    messages_df,
    reviews,
    stored_events_df,
)
from tests.comparing import sorted_rows
from tillstream.functions.times import HOUR
from tillstream.operators import audits, monitoring, tuning
from tillstream.operators.grouping import LARGE_BLOCK_SIZE
from tillstream.operators.quality import judge_events
from tillstream.rules import AlertLimits


def test_offset_gaps_match_reference_across_bitmap_word_and_block_boundaries():
    rng = random.Random(1)
    offsets = {*range(64, 192), 255, 256, 3 * LARGE_BLOCK_SIZE, 2**40, -1}
    offsets |= {
        LARGE_BLOCK_SIZE + delta for delta in range(-150, 150) if rng.random() < 0.8
    }
    facts_df = stored_events_df(
        *map(fact, offsets - {100}), fact(255), fact(5, kafka_partition=1)
    )
    adjacent_offsets = pairwise(sorted(offsets))
    expected_gaps = [
        ("sales", 0, low + 1, high - 1, high - low - 1)
        for low, high in adjacent_offsets
        if high > low + 1
    ]
    assert (
        sorted_rows(monitoring.offset_gaps(facts_df, stored_events_df(error(100))))
        == expected_gaps
    )


def test_cumulative_row_count_spans_large_batch_id_gaps():
    large_batch_id = 5 * LARGE_BLOCK_SIZE
    growth_df = monitoring.rows_per_batch(
        {
            "a": stored_events_df(fact(), fact(), fact(batch_id=large_batch_id)),
            "b": stored_events_df(fact(batch_id=1)),
        }
    )
    assert sorted_rows(growth_df) == [
        ("a", 0, 2, 2),
        ("a", large_batch_id, 1, 3),
        ("b", 1, 1, 1),
    ]


def test_consumer_lag_counts_each_message_until_first_load():
    facts_df = stored_events_df(
        fact(0, ingestion_timestamp=time_from_noon(minutes=2)),
        fact(0, ingestion_timestamp=time_from_noon(minutes=9)),
    )
    errors_df = stored_events_df(
        error(
            1,
            kafka_timestamp=time_from_noon(minutes=1),
            ingestion_timestamp=time_from_noon(seconds=59),
        )
    )
    assert sorted_rows(
        monitoring.consumer_lag(facts_df, errors_df).drop("topic", "kafka_partition")
    ) == [
        (NOON, 1, 0, 1),
        (time_from_noon(minutes=1), 1, 1, 1),
        (time_from_noon(minutes=2), 0, 1, 0),
    ]


def test_alert_limits_are_exclusive_and_rate_alerts_require_min_events():
    at_limit = [event(quantity=0), *[event()] * 4]
    over_limit = [event(quantity=0, event_time=None)] * 2 + [event(event_time=None)] * 3
    validated_df = judge_events(
        events(*at_limit, *over_limit, event(time=time_from_noon(hours=1), quantity=0))
    )
    periods_df = monitoring.quality_by_period(
        validated_df, "event_timestamp", HOUR, AlertLimits(0.2, 1, min_events=5)
    )
    assert sorted_rows(monitoring.filter_alerting_periods(periods_df)) == [
        (None, 5, 2, 2, 0.4, True, True)
    ]


def test_throughput_counts_bytes_and_breaks_ties_by_lowest_partition():
    topic_df = messages_df(
        make_message(0, "é", kafka_partition=3, message_key=b"k"),
        make_message(1, None, time_from_noon(milliseconds=999), kafka_partition=2),
        make_message(2, None, time_from_noon(seconds=1), kafka_partition=4),
    )
    assert sorted_rows(monitoring.topic_throughput(topic_df)) == [
        ("sales", NOON, 3, 0.05, 3, 2, 2, 1 / 3)
    ]


def test_event_is_late_only_after_exceeding_allowed_lateness():
    event_times = (
        time_from_noon(minutes=-10),
        time_from_noon(minutes=-10, microseconds=-1),
        time_from_noon(seconds=1),
        None,
    )
    facts_df = stored_events_df(*(fact(time=event_time) for event_time in event_times))
    assert sorted_rows(audits.late_arrivals_by_source(facts_df)) == [
        ("till", 4, 1, 1, 1, 20.0, 600.000001)
    ]
    assert (
        dict(
            sorted_rows(
                audits.unenforced_rule_audit(facts_df), "rule_name", "row_count"
            )
        )["late_event"]
        == 1
    )


def test_duplicate_report_distinguishes_case_whitespace_and_null_position():
    exact_duplicates = [event(event_id="same", order_id=None)] * 2
    category_variants = [event(category=text) for text in ("toys", "Toys", "toys ")]
    swapped_nulls = [
        event(category=None, currency="x", order_id="O2"),
        event(category="x", currency=None, order_id="O2"),
    ]
    report_df = audits.duplicate_event_report(
        events(
            *exact_duplicates,
            *category_variants,
            *swapped_nulls,
            *[event(event_id=None)] * 2
        )
    )
    assert sorted_rows(report_df) == [("E1", 5, 5, 2, True), ("same", 2, 1, 0, False)]


def test_null_check_result_can_be_sole_failure_cause():
    errors_df = stored_events_df(
        error(is_valid_amount=True, is_amount_consistent=None),
        error(is_valid_quantity=False),
    )
    assert sorted_rows(
        audits.failed_rules_by_source(errors_df).drop("source_system")
    ) == [
        ("amount", 2, 1, 0, 0),
        ("consistency", 2, 0, 1, 1),
        ("quantity", 2, 1, 0, 0),
    ]


def test_threshold_sweep_flags_order_on_any_event_and_uses_latest_non_null_label():
    events_df = events(
        event(order_id="A"),
        event(order_id="A", quantity=10),
        event(order_id="B"),
        event(99, order_id="C"),
    )
    reviews_df = reviews(
        ("A", NOON, False),
        ("A", NOON, True),
        ("A", time_from_noon(hours=1), None),
        ("B", NOON, True),
        ("unknown", NOON, True),
    )
    assert sorted_rows(
        tuning.anomaly_threshold_sweep(events_df, reviews_df, [10, 11], [99])
    ) == [
        (10, 99, 2, 1, 1, 1.0, 0.5),
        (11, 99, 1, 0, 0, None, 0.0),
    ]


def test_watermark_is_based_only_on_earlier_batches():
    facts_df = stored_events_df(
        fact(time=time_from_noon(minutes=11)),
        fact(amount=1),
        fact(amount=2, batch_id=9),
        fact(time=None, batch_id=9),
    )
    assert sorted_rows(tuning.watermark_delay_sweep(facts_df, [10, 11])) == [
        (10, 1, 2.0, 1 / 3),
        (11, 0, 0.0, 0.0),
    ]
