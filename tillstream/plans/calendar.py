"""Dates in the March 2025 trading period, used by period-end reports, replays and backtests."""

from datetime import UTC, date, datetime

PERIOD_START = date(2025, 3, 3)
PERIOD_END = datetime(2025, 3, 31, tzinfo=UTC)

# Split replays midway through the two busiest minutes of the closing sale, so that open windows span the cutoffs.
REPLAY_CUTS = (
    datetime(2025, 3, 30, 21, 0, 30, tzinfo=UTC),
    datetime(2025, 3, 30, 23, 30, 30, tzinfo=UTC),
)

DAILY_SALES_CUT = datetime(2025, 3, 29, 12, tzinfo=UTC)
FIRST_OPEN_DAY = date(2025, 3, 29)
FRAUD_TEST_FROM = datetime(2025, 3, 27, tzinfo=UTC)
FORECAST_FROM = date(2025, 3, 28)
