"""Data quality audits that identify problems and their sources in messages, raw events and stored rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import sum_money_if
from tillstream.functions.payloads import (
    infer_field_types,
    extract_key_initials,
    single_json_document,
)
from tillstream.functions.times import seconds_between
from tillstream.operators.grouping import explode_structs, build_struct
from tillstream.operators.lookups import join_lookup
from tillstream.operators.quality import QUALITY_CHECKS
from tillstream.rules import DEFAULT_RULES, Rules
from tillstream.schemas import SALE_EVENT_SCHEMA
from tillstream.sources.workspace import materialize

# Fields that producers must populate, although no quality rule enforces this.
REQUIRED_FIELDS = ("event_id", "event_time", "order_id", "customer_id", "product_id")


def payload_schema_drift(messages_df: DataFrame) -> DataFrame:
    """Return the message count and first and last seen times for each top-level key and JSON type.

    Event fields missing from a payload are reported as `absent`. A payload that is not a single JSON object
    is counted once as `unreadable`, with a null field name.
    """
    signature = extract_key_initials(single_json_document("message_value"))
    signatures_df = messages_df.groupBy(signature.alias("outline")).agg(
        F.count("*").alias("message_count"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    missing_fields = F.transform(
        F.array_except(F.lit(SALE_EVENT_SCHEMA.names), F.col("sent.field_name")),
        lambda name: build_struct(field_name=name, json_kind=F.lit("absent")),
    )
    malformed_marker = F.array(
        build_struct(
            field_name=F.lit(None).cast("string"), json_kind=F.lit("unreadable")
        )
    )
    is_known = F.coalesce(
        F.col("field_name").isin(SALE_EVENT_SCHEMA.names), F.lit(False)
    )
    return (
        signatures_df.withColumn("sent", infer_field_types("outline"))
        .select(
            "*",
            F.inline(F.coalesce(F.concat("sent", missing_fields), malformed_marker)),
        )
        .groupBy("field_name", "json_kind", is_known.alias("is_known"))
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def duplicate_event_report(events_df: DataFrame) -> DataFrame:
    """Report duplicate event ids, flagging a conflict when the duplicates differ in any field.

    Ids are counted first so that only the few duplicated events need a full comparison.
    """
    duplicate_ids_df = (
        events_df.groupBy("event_id").count().filter("count > 1").select("event_id")
    )
    duplicates_df = join_lookup(
        events_df, materialize(duplicate_ids_df, "repeated-ids"), ["event_id"], "semi"
    )
    versions_df = duplicates_df.groupBy(*SALE_EVENT_SCHEMA.names).count()
    return (
        versions_df.groupBy("event_id")
        .agg(
            F.sum("count").alias("copy_count"),
            F.count("*").alias("version_count"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .withColumn("is_conflict", F.col("version_count") > 1)
    )


def failed_rules_by_source(errors_df: DataFrame) -> DataFrame:
    """Count rows per source system and quality rule where the rule failed, was null or was the sole error."""
    passed_by_rule = {
        rule: F.col(flag).eqNullSafe(True) for rule, flag in QUALITY_CHECKS.items()
    }
    has_single_violation = (
        sum((~passed).cast("int") for passed in passed_by_rule.values()) == 1
    )
    rule_stats = (
        build_struct(
            rule_name=F.lit(rule),
            error_count=F.count("*"),
            failed_count=F.count_if(~F.col(flag)),
            undecided_count=F.count_if(F.col(flag).isNull()),
            sole_cause_count=F.count_if(has_single_violation & ~passed_by_rule[rule]),
        )
        for rule, flag in QUALITY_CHECKS.items()
    )
    return errors_df.groupBy("source_system").agg(explode_structs(*rule_stats))


def late_arrivals_by_source(
    facts_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count events per source system that have a null or future timestamp or exceed the allowed lateness."""
    delay = seconds_between("event_timestamp", "kafka_timestamp")
    is_late = delay > rules.late_after.total_seconds()
    return facts_df.groupBy("source_system").agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("event_timestamp").isNull()).alias("timeless_count"),
        F.count_if(delay < 0).alias("early_count"),
        F.count_if(is_late).alias("late_count"),
        sum_money_if(is_late, "order_amount").alias("late_sales"),
        F.max(delay).alias("max_delay_seconds"),
    )


def unenforced_rule_audit(
    facts_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the accepted orders and sales that each declared but unenforced rule would reject."""
    violations = {
        "missing_required_field": F.expr(
            " OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS)
        ),
        "unaccepted_currency": ~F.col("currency")
        .isin(*rules.accepted_currencies)
        .eqNullSafe(True),
        "test_event": F.col("is_test_event"),
        "late_event": seconds_between("event_timestamp", "kafka_timestamp")
        > rules.late_after.total_seconds(),
        "unreadable_time": F.col("event_timestamp").isNull(),
    }
    rule_stats = (
        build_struct(
            rule_name=F.lit(rule),
            row_count=F.count_if(is_violation),
            gross_sales=sum_money_if(is_violation, "order_amount"),
            row_share=F.try_divide(F.count_if(is_violation), F.count("*")),
        )
        for rule, is_violation in violations.items()
    )
    return facts_df.agg(explode_structs(*rule_stats))
