"""Strict JSON payload parsing for cases where Spark's defaults are lenient."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_STRING_MARKER = "s"
# Captures the next number outside a string literal, along with the text preceding it.
_NEXT_NUMBER = rf'\G((?:{_STRING_LITERAL}|[^"\d-])*+)([\d.eE+-]++)'
# A Unicode noncharacter, reserved for internal use.
_NUMBER_MARKER = "\ufdd0"
# Matches the start of a line that looks like a number, array or object reserialized by Spark.
_RESERIALIZED_VALUE = r'(?m)^(?:-?\d++\.\d++(?:E|$)|0$|[\[{]|"?-?Infinity)'


def single_json_document(payload: ColumnOrName) -> Column:
    """Return the payload as a string, or null if it is invalid UTF-8 or has content after its first object.

    `from_json` stops after the first value and ignores the rest. Most payloads take a fast path: a flat object
    that ends at its first closing brace cannot have trailing content. The others are wrapped in an array and
    in an object, since no trailing content is valid in both contexts.
    """
    json_str = as_column(payload).cast("string")
    is_flat = F.octet_length(F.substring_index(json_str, "}", 1)) + 1 >= F.octet_length(
        json_str
    )
    is_valid_in_array = (
        F.json_array_length(F.concat(F.lit("["), json_str, F.lit("]"))) == 1
    )
    is_valid_in_object = F.json_object_keys(
        F.concat(F.lit('{"value":'), json_str, F.lit("}"))
    ).isNotNull()
    return F.when(
        F.is_valid_utf8(json_str)
        & (is_flat | (is_valid_in_array & is_valid_in_object)),
        json_str,
    )


def is_malformed(json_str: ColumnOrName) -> Column:
    """Check whether a record rejected by `from_json` is invalid JSON rather than just a type mismatch."""
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_malformed"}
    return F.from_json(json_str, "_malformed string", options)["_malformed"].isNotNull()


def extract_raw_fields(json_str: ColumnOrName, fields: Sequence[str]) -> Column:
    """Extract `fields` from a JSON object as strings, preserving the original number formatting.

    Spark reserializes numbers parsed into string fields, so `1.50` becomes `1.5`. The columns named in `fields`
    must hold Spark's parsed values. If none looks reserialized, the second parse is skipped and the result is null.
    """
    quoted = F.regexp_replace(
        json_str, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$3{_NUMBER_MARKER}"'
    )
    needs_raw = F.concat_ws("\n", *fields).rlike(_RESERIALIZED_VALUE)
    return F.from_json(
        F.when(needs_raw, quoted),
        ", ".join(f"{name} string" for name in fields),
        STRICT_JSON_OPTIONS,
    )


def strip_number_markers(field_expr: str) -> str:
    """Build a SQL expression that restores the original text of a field from `extract_raw_fields`."""
    return f"""regexp_replace({field_expr}, '"?{_NUMBER_MARKER}([0-9.eE+-]+){_NUMBER_MARKER}"?', '$1')"""


def extract_key_initials(json_str: ColumnOrName) -> Column:
    """Return each top-level key, in order, with the first character of its value; null if not a JSON object.

    Values are parsed as strings, so string literals are first prefixed with a marker to distinguish `"1"` from `1`.
    The result has low cardinality, so it is worth aggregating before expanding it with `infer_field_types`.
    """
    marked_json = F.regexp_replace(json_str, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')
    field_map = F.from_json(marked_json, "map<string, string>", STRICT_JSON_OPTIONS)
    return F.map_entries(
        F.transform_values(field_map, lambda _, value: F.substring(value, 1, 1))
    )


def infer_field_types(key_initials: ColumnOrName) -> Column:
    """Convert `extract_key_initials` output to an array of (field_name, json_kind).

    For duplicate keys, only the last occurrence is kept.
    """
    key_initials = as_column(key_initials)
    keys = key_initials["key"]
    deduplicated_entries = F.filter(
        key_initials,
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry.key
        ),
    )
    return F.transform(
        F.when(F.size(F.array_distinct(keys)) == F.size(keys), key_initials).otherwise(
            deduplicated_entries
        ),
        lambda entry: F.struct(
            F.substr(entry.key, F.lit(len(_STRING_MARKER) + 1)).alias("field_name"),
            _infer_json_type(entry.value).alias("json_kind"),
        ),
    )


def _infer_json_type(first_char: Column) -> Column:
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
