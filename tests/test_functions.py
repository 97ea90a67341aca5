import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.building import NOON, time_from_noon, event, events, fact, stored_events_df
from tests.comparing import sorted_rows
from tillstream.functions.money import average_money, format_money, sum_money
from tillstream.functions.text import lower_trim
from tillstream.functions.times import (
    DAY,
    HOUR,
    floor_time,
    as_timestamp_column,
    parse_iso_time,
    shift_time,
    utc_date,
)
from tillstream.learning.scales import log_magnitude


def test_parse_iso_time_accepts_supported_formats():
    expected = {
        "2025-03-10T12:00:00Z": NOON,
        "2025-03-10T12:00:00": NOON,
        "2025-03-10 12:00:00": NOON,
        "2025-03-10T12:00": NOON,
        "2025-03-10T13:00+01:00": NOON,
        "2025-03-10T17:30:00+0530": NOON,
        "2025-03-10T07:00:00.250-05:00": time_from_noon(milliseconds=250),
        "2025-03-10T12:00:00.000001": time_from_noon(microseconds=1),
        "2025-03-10": time_from_noon(hours=-12),
        "20250310T120000Z": NOON,
        "20250310T1200": NOON,
        "20250310T1330+0130": NOON,
        "20250310T120000,25": time_from_noon(milliseconds=250),
        "20250310": time_from_noon(hours=-12),
        # This wall-clock time does not exist in the session time zone (DST gap).
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        "1969-12-31T23:59:59": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    parsed_df = events(*(event(event_time=text) for text in expected)).select(
        "event_time", parse_iso_time("event_time")
    )
    assert dict(sorted_rows(parsed_df)) == expected


def test_parse_iso_time_returns_null_for_invalid_input():
    texts = [
        None,
        "",
        "not set",
        "now",
        "2025",
        "12:30:00",
        "10/03/2025 12:00",
        "1741608000000",
    ]
    texts += [
        "2025-02-30T12:00:00Z",
        "2025-03-10T25:00:00",
        "2025-03-10T12:00:00 Europe/Paris",
    ]
    parsed_df = events(*(event(event_time=text) for text in texts)).select(
        parse_iso_time("event_time")
    )
    assert sorted_rows(parsed_df) == [(None,)] * len(texts)


def test_time_truncation_uses_utc_and_handles_pre_epoch_timestamps():
    timestamps = [
        time_from_noon(hours=-11, minutes=-15),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    df = stored_events_df(*(fact(time=timestamp) for timestamp in timestamps))
    assert sorted_rows(
        df.select(floor_time("event_timestamp", HOUR), utc_date("event_timestamp"))
    ) == [
        (datetime(1969, 12, 31, 23, tzinfo=UTC), date(1969, 12, 31)),
        (time_from_noon(hours=-12), date(2025, 3, 10)),
    ]


def test_shifts_ignore_daylight_saving_and_naive_times_are_utc(spark):
    shifted = shift_time(as_timestamp_column(NOON.replace(tzinfo=None)), -7 * DAY)
    assert sorted_rows(spark.range(1).select(shifted)) == [(time_from_noon(days=-7),)]


def test_sum_money_is_exact(spark):
    assert spark.range(100_000).agg(sum_money(F.lit(0.1))).first()[0] == 10_000.0


def test_average_money_matches_decimal_arithmetic(spark):
    df = spark.range(-60, 60).select(
        F.col("id").alias("cents"), F.explode(F.lit([0, 1, 2, 3, 4, 8])).alias("n")
    )
    for cents, count, average in df.withColumn(
        "average", average_money("cents", "n")
    ).collect():
        expected = (
            float((Decimal(cents) / count).quantize(1, ROUND_HALF_UP) / 100)
            if count
            else None
        )
        assert average == expected


def test_format_money_avoids_scientific_notation():
    expected = {
        12_345_678.9: "12345678.90",
        682_234_079_815.43: "682234079815.43",
        -0.0: "0.00",
        None: None,
    }
    formatted_df = events(*map(event, expected)).select(
        "order_amount", format_money("order_amount")
    )
    assert dict(sorted_rows(formatted_df)) == expected


def test_lower_trim_strips_spaces_but_not_tabs():
    df = events(event(category="  CAFÉ "), event(category="Toys\t"))
    assert sorted_rows(df.select(lower_trim("category"))) == [("café",), ("toys\t",)]


def test_log_magnitude_distinguishes_large_values_and_stays_finite():
    magnitudes_df = events(
        *map(event, [1e5, -1e9, 0.0, None, math.inf, math.nan])
    ).select(log_magnitude("order_amount"))
    assert [value for (value,) in sorted_rows(magnitudes_df)] == pytest.approx(
        [*map(math.log, (0.01, 1, 1, 1, 1e5, 1e9))]
    )
