"""Event cleaning, data quality validation and anomaly flagging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import prevent_filter_pushdown
from tillstream.functions.text import lower_trim
from tillstream.functions.times import (
    TimestampLike,
    as_timestamp_column,
    parse_iso_time,
)
from tillstream.rules import DEFAULT_RULES, Rules
from tillstream.schemas import LINEAGE_COLUMNS, STORED_EVENT_SCHEMA

VALID = "valid"
INVALID = "invalid"

# Maps each quality rule to its result column.
QUALITY_CHECKS = {
    "quantity": "is_valid_quantity",
    "amount": "is_valid_amount",
    "consistency": "is_amount_consistent",
}
CHECKED_FIELDS = ("quantity", "unit_price", "order_amount")
FREE_TEXT_FIELDS = ("customer_email", "category", "sales_channel")

# Values stored in the `anomaly_reason` column.
NON_POSITIVE_QUANTITY = "non_positive_quantity"
HIGH_QUANTITY = "unusually_high_quantity"
HIGH_VALUE = "high_value_order"
AMOUNT_MISMATCH = "amount_mismatch"
RULE_FAILED = "quality_rule_failed"


def judge_events(
    events: DataFrame, rules: Rules = DEFAULT_RULES, now: TimestampLike = None
) -> DataFrame:
    """Clean, validate and flag events without dropping rows. Event time, currency and the test flag are not checked."""
    return validate_and_flag(normalize_text(derive_timestamps(events, now)), rules)


def judge_events_coarsely(
    events: DataFrame, rules: Rules = DEFAULT_RULES, now: TimestampLike = None
) -> DataFrame:
    """Like `judge_events`, but use coarse reasons, normalize only the email and set the lineage columns to null."""
    cleaned = normalize_text(derive_timestamps(events, now), ("customer_email",))
    flagged = flag_anomalies(check_quality(cleaned, rules), coarse_reason(rules))
    return flagged.withColumns(
        {
            name: F.lit(None).cast(STORED_EVENT_SCHEMA[name].dataType)
            for name in LINEAGE_COLUMNS
        }
    )


def derive_timestamps(events: DataFrame, now: TimestampLike = None) -> DataFrame:
    """Add `event_timestamp` (null if `event_time` cannot be parsed) and `ingestion_timestamp`."""
    parsed = events.withColumn(
        "event_timestamp", prevent_filter_pushdown(parse_iso_time("event_time"))
    )
    return parsed.withColumn("ingestion_timestamp", as_timestamp_column(now))


def normalize_text(
    events: DataFrame, fields: tuple[str, ...] = FREE_TEXT_FIELDS
) -> DataFrame:
    """Lowercase and trim the given free-text fields, skipping any that are not in the schema."""
    return events.withColumns(
        {name: lower_trim(name) for name in events.columns if name in fields}
    )


def validate_and_flag(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run the validation and flagging steps of `judge_events`. Only the `CHECKED_FIELDS` are required."""
    return flag_anomalies(check_quality(events, rules), detailed_reason(rules))


def check_quality(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `computed_order_amount`, the three quality check columns and `quality_status`.

    A check is null if a required input is null. An event is valid only if it passes all three.
    """
    amount = F.col("order_amount")
    checks = {
        "is_valid_quantity": F.col("quantity") > 0,
        "is_valid_amount": (amount > 0) & (amount <= rules.max_order_amount),
        "is_amount_consistent": F.abs(amount - F.col("computed_order_amount"))
        <= rules.amount_tolerance,
    }
    passes_all = F.expr(" AND ".join(checks))
    return (
        events.withColumn(
            "computed_order_amount", F.expr("round(quantity * unit_price, 2)")
        )
        .withColumns(checks)
        .withColumn("quality_status", F.when(passes_all, VALID).otherwise(INVALID))
    )


def flag_anomalies(checked_events: DataFrame, reason: Column) -> DataFrame:
    """Add `anomaly_reason` and `is_anomaly` to quality-checked events."""
    return checked_events.withColumns(
        {"anomaly_reason": reason, "is_anomaly": reason.isNotNull()}
    )


def detailed_reason(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a checked event's anomaly reason, or null. An invalid event, such as a free item, may have no reason."""
    return _first_matching_reason(
        {
            NON_POSITIVE_QUANTITY: ~F.col("is_valid_quantity"),
            **_large_order_conditions(rules),
            AMOUNT_MISMATCH: ~F.col("is_amount_consistent"),
        }
    )


def coarse_reason(rules: Rules = DEFAULT_RULES) -> Column:
    """Like `detailed_reason`, but use one catch-all reason for invalid events that are not large orders."""
    return _first_matching_reason(
        {**_large_order_conditions(rules), RULE_FAILED: is_invalid()}
    )


def is_large_order(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the quantity or amount is at or above its anomaly threshold."""
    conditions = _large_order_conditions(rules)
    return conditions[HIGH_QUANTITY] | conditions[HIGH_VALUE]


def is_invalid() -> Column:
    """Return whether a checked event failed the quality rules."""
    return F.col("quality_status") != VALID


def filter_valid_events(checked_events: DataFrame) -> DataFrame:
    """Return the valid events, which belong in the fact table."""
    # The first two predicates hold for every valid event, but unlike the status filter they are pushed down to the scan.
    return checked_events.filter("quantity > 0 AND order_amount > 0").filter(
        ~is_invalid()
    )


def filter_invalid_events(checked_events: DataFrame) -> DataFrame:
    """Return the invalid events, which belong in the error table."""
    return checked_events.filter(is_invalid())


def _large_order_conditions(rules: Rules) -> dict[str, Column]:
    return {
        HIGH_QUANTITY: F.col("quantity") >= rules.high_quantity,
        HIGH_VALUE: F.col("order_amount") >= rules.high_amount,
    }


def _first_matching_reason(conditions: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in conditions.items())
    )
