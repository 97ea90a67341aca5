"""Serialize and deserialize events as UTF-8 JSON messages keyed by order ID."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tillstream.functions.columns import prevent_filter_pushdown
from tillstream.functions.payloads import (
    STRICT_JSON_OPTIONS,
    is_malformed,
    extract_raw_fields,
    single_json_document,
    strip_number_markers,
)
from tillstream.schemas import LINEAGE_COLUMNS, SALE_EVENT_SCHEMA

# Patterns matching the variant types of the JSON literals accepted for each non-string field type.
_ACCEPTED_LITERALS = {
    IntegerType(): "^BIGINT",
    DoubleType(): "^(BIGINT|DECIMAL|DOUBLE)",
    BooleanType(): "^BOOLEAN",
}
_ALL_FIELDS = tuple(SALE_EVENT_SCHEMA.names)


def parse_events(
    messages: DataFrame,
    field_names: Sequence[str] = _ALL_FIELDS,
    keep: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Parse each message into a row with the `keep` columns (lineage by default) and the requested event fields.

    A type mismatch nulls only the affected field, and duplicate JSON keys use the last value. A payload that
    is not exactly one JSON object nulls all fields. Bad messages are never dropped and never fail the job.
    """
    selected_fields = [SALE_EVENT_SCHEMA[name] for name in field_names]
    schema = StructType([*selected_fields, StructField("_faulty_text", StringType())])
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_faulty_text"}
    event = F.from_json(single_json_document("message_value"), schema, options)
    # Use a generator, as in `prevent_filter_pushdown`, so downstream filters do not reparse the JSON per field.
    events = messages.select(
        *keep,
        F.col("message_value").cast("string").alias("_text"),
        F.inline(F.array(event)),
    )
    reparsed = events.withColumn(
        "_reread", prevent_filter_pushdown(_reparse_irregular_payload(selected_fields))
    )
    return reparsed.selectExpr(*keep, *map(_resolve_field_sql, selected_fields))


def event_json() -> Column:
    """Serialize the 17 event fields as one JSON object, in schema order and with explicit nulls.

    Infinity is written as a number that overflows a double. NaN, which JSON cannot express, becomes the string "NaN".
    """
    json_text = F.to_json(
        F.struct(*SALE_EVENT_SCHEMA.names), {"ignoreNullFields": "false"}
    )
    has_infinity = (F.abs("unit_price") == float("inf")) | (
        F.abs("order_amount") == float("inf")
    )
    unquoted = F.regexp_replace(
        json_text, r',"(unit_price|order_amount)":"(-?)Infinity"', r',"$1":$2\1e999'
    )
    return F.when(has_infinity, unquoted).otherwise(json_text)


def serialize_events(events: DataFrame) -> DataFrame:
    """Serialize each event to `message_key` and `message_value`. Round-trips through `parse_events`."""
    return events.select(
        F.col("order_id").cast("binary").alias("message_key"),
        event_json().cast("binary").alias("message_value"),
    )


def _reparse_irregular_payload(fields: Sequence[StructField]) -> Column:
    """Reparse irregular payloads to correct the initial parse. Regular payloads are not parsed again.

    The initial parse returns partial results on a syntax error, keeps an earlier value of a duplicate key whose
    last value has the wrong type, and reformats numbers in string fields.
    """
    struct_columns = [is_malformed("_faulty_text").alias("is_malformed")]
    if variant_fields := [
        f"{field.name} variant"
        for field in fields
        if field.dataType in _ACCEPTED_LITERALS
    ]:
        struct_columns.append(
            F.from_json(
                "_faulty_text", ", ".join(variant_fields), STRICT_JSON_OPTIONS
            ).alias("last")
        )
    if string_fields := [
        field.name for field in fields if field.dataType == StringType()
    ]:
        struct_columns.append(
            extract_raw_fields("_text", string_fields).alias("literal")
        )
    return F.struct(*struct_columns)


def _resolve_field_sql(field: StructField) -> str:
    """Build the SQL expression that resolves a field's final value from both parsing passes."""
    name = field.name
    if field.dataType in _ACCEPTED_LITERALS:
        is_accepted = f"schema_of_variant(_reread.last.{name}) RLIKE '{_ACCEPTED_LITERALS[field.dataType]}'"
        is_castable = f"try_cast(_reread.last.{name} AS {field.dataType.simpleString()}) IS NOT NULL"
        value = f"if(_faulty_text IS NULL OR ({is_accepted} AND {is_castable}), {name}, NULL)"
    else:
        value = f"coalesce({strip_number_markers(f'_reread.literal.{name}')}, {name})"
    return f"if(_reread.is_malformed, NULL, {value}) AS {name}"
