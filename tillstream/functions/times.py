"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column

TimestampLike = datetime | Column | None

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO-8601 extended calendar formats.
_DATE = r"\d{4}-\d\d-\d\d"
_HOUR_AND_MINUTE = r"[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d++)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_WITH_ZONE = rf"\A{_DATE}{_HOUR_AND_MINUTE}{_SECONDS}{_ZONE}\z"
_ISO_WITHOUT_ZONE = rf"\A{_DATE}(?:{_HOUR_AND_MINUTE}(?:{_SECONDS})?)?\z"
_ISO_WITH_ZONE_NO_SECONDS = rf"\A{_DATE}{_HOUR_AND_MINUTE}{_ZONE}\z"
# ISO-8601 basic formats (no separators).
_ISO_BASIC_FORMAT = (
    rf"\A(\d{{4}})(\d\d)(\d\d)(?:T(\d\d)(\d\d)(\d\d(?:[.,]\d++)?)?({_ZONE})?)?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def as_timestamp_column(timestamp: TimestampLike) -> Column:
    """Convert a timestamp to a Column, using the query's current timestamp for None."""
    if isinstance(timestamp, datetime):
        return F.lit(to_utc(timestamp))
    return F.current_timestamp() if timestamp is None else timestamp


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no time zone. Return null for any other input.

    The format is validated first because a plain cast also accepts `2025`, or `12:30` as a time on today's date.
    """
    text = as_column(text)
    time_padding = F.substr(F.lit("yyyy-mm-ddT00:00:00"), F.length(text) + 1)
    normalized = (
        F.when(text.rlike(_ISO_WITH_ZONE), text)
        .when(text.rlike(_ISO_WITHOUT_ZONE), F.concat(text, time_padding, F.lit("Z")))
        .when(
            text.rlike(_ISO_WITH_ZONE_NO_SECONDS),
            F.overlay(text, F.lit(":00"), len("yyyy-mm-ddThh:mm") + 1, 0),
        )
        .when(text.rlike(_ISO_BASIC_FORMAT), _to_extended_format(text))
    )
    return normalized.try_cast("timestamp")


def shift_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def floor_time(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC-aligned `period`."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, to_micros(period)))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def utc_hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(timestamp) / HOUR.total_seconds()), 24)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(SECOND)


def _to_extended_format(basic_iso: Column) -> Column:
    delimited = F.translate(
        F.regexp_replace(basic_iso, _ISO_BASIC_FORMAT, "$1-$2-$3T$4:$5:$6$7"), ",", "."
    )
    padded = F.regexp_replace(delimited, r"([T:])(?!\d)", "$100")
    return F.regexp_replace(padded, r"(T[\d:.]+)\z", "$1Z")
