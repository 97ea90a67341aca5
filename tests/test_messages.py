import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import time_from_noon, event, events, make_message, messages_df
from tests.comparing import assert_results_equal, sorted_rows
from tillstream.operators.audits import payload_schema_drift
from tillstream.operators.messages import serialize_events, parse_events
from tillstream.schemas import SALE_EVENT_SCHEMA
from tillstream.sources.warehouse import Warehouse

FIELDS = ("order_id", "quantity", "unit_price", "is_test_event")

# Synthetic malformed payloads.
UNPARSEABLE_PAYLOADS = [
    None,
    "",
    "upstream said no",
    "null",
    "17",
    '[{"order_id": "O1"}]',
    '{"order_id": "O1", "quantity": 2',
    '{"quantity": "two", "order_id": "O',
    '{"order_id": "O1"} trailing',
    '{"order_id": "O1"}{"order_id": "O2"}',
    '{"order_id": "O1"}]',
    '{"order_id": "O1"}}',
    '{"order_id": "O1"}, "more": {}',
    '{"order_id": "O1",}',
    "{'order_id': 'O1'}",
    '{"order_id": "O1", "unit_price": NaN}',
    '{"order_id":"O1","category":"a\\q}',
    '{"order_id":"O1","category":"a\tb"}',
    b'{"order_id": "caf\xe9"}',
    b"\x1f\x8b\x08\xff",
]


def parse_payloads(*payloads):
    parsed_df = parse_events(
        messages_df(
            *(make_message(offset, payload) for offset, payload in enumerate(payloads))
        )
    )
    return [row[1:] for row in sorted_rows(parsed_df, "kafka_offset", *FIELDS)]


def test_unparseable_payloads_produce_rows_with_null_fields():
    assert parse_payloads(*UNPARSEABLE_PAYLOADS) == [(None, None, None, None)] * len(
        UNPARSEABLE_PAYLOADS
    )


@pytest.mark.parametrize(
    ("payload", "fields"),
    [
        (
            '{"order_id": "O1", "quantity": "2", "unit_price": 3, "is_test_event": 0}',
            ("O1", None, 3.0, None),
        ),
        (
            '{"quantity": 2.0, "unit_price": "NaN", "is_test_event": true}',
            (None, None, None, True),
        ),
        (
            '{"quantity": 2147483648, "unit_price": 1e2, "is_test_event": "no"}',
            (None, None, 100.0, None),
        ),
        (
            '{"unit_price": {"quantity": 9}, "quantity": 2147483647}',
            (None, 2147483647, None, None),
        ),
        (
            '{"device": {"order_id": "inner"}, "Order_Id": "x", "quantity": 1}',
            (None, 1, None, None),
        ),
        (
            '{"order_id": "a", "order_id": "b", "quantity": "x", "quantity": 2}',
            ("b", 2, None, None),
        ),
        (
            '{"quantity": 2, "quantity": "2", "unit_price": 1.5, "unit_price": null}',
            (None, None, None, None),
        ),
        ('{"order_id": 12}', ("12", None, None, None)),
        ('{"order_id": 1.50, "unit_price": 1.50}', ("1.50", None, 1.5, None)),
        (
            '{"note": "-1 \\" 2", "order_id": 1e2, "quantity": "2"}',
            ("1e2", None, None, None),
        ),
        (
            '{"order_id": 12345678901234567890.5}',
            ("12345678901234567890.5", None, None, None),
        ),
        ('{"order_id": [-0.10,"1.50"]}', ('[-0.10,"1.50"]', None, None, None)),
        ('{"order_id": {"a":[1,true]}}', ('{"a":[1,true]}', None, None, None)),
        (' {"order_id": " caf\\u00e9 }\\n"}\n', (" café }\n", None, None, None)),
    ],
)
def test_fields_are_parsed_independently(payload, fields):
    assert parse_payloads(payload) == [fields]


def test_event_serialization_round_trip(spark, data_dir):
    edge_cases_df = events(
        {},
        event(
            category=' "É"\\\t\x00😀 ',
            unit_price=1e-320,
            order_amount=1e300,
            quantity=-(2**31),
        ),
    )
    edge_cases_df = edge_cases_df.union(
        events(event(math.inf, category=',"unit_price":"Infinity"'), event(-math.inf))
    )
    events_df = Warehouse(spark, data_dir).read_events().union(edge_cases_df)
    assert_results_equal(parse_events(serialize_events(events_df), keep=[]), events_df)


def test_message_is_keyed_by_order_id_and_includes_null_fields():
    [(key, value)] = sorted_rows(serialize_events(events({"order_id": "Ö1"})))
    assert key == "Ö1".encode()
    expected_fields = dict.fromkeys(SALE_EVENT_SCHEMA.names) | {"order_id": "Ö1"}
    assert list(json.loads(value).items()) == list(expected_fields.items())


def test_schema_drift_reports_unknown_keys_missing_keys_and_type_changes():
    drifted_payload = '{"quantity": 1, "quantity": "1", "s\\"": [], "": {"nested": 1}, "note": "true", "n": -1e3, "b": false}'
    drift_df = payload_schema_drift(
        messages_df(
            make_message(0, event()),
            make_message(1, drifted_payload, time_from_noon(hours=1)),
        )
    )
    field_stats = {
        (name, json_type): stats for name, json_type, *stats in sorted_rows(drift_df)
    }
    assert field_stats["quantity", "number"] == [
        True,
        1,
        time_from_noon(),
        time_from_noon(),
    ]
    assert (
        field_stats["quantity", "string"]
        == field_stats["order_id", "absent"]
        == [True, 1, time_from_noon(hours=1), time_from_noon(hours=1)]
    )
    unknown_fields = {
        name_and_type
        for name_and_type, (is_known, *_) in field_stats.items()
        if not is_known
    }
    assert unknown_fields == {
        ('s"', "array"),
        ("", "object"),
        ("note", "string"),
        ("n", "number"),
        ("b", "boolean"),
    }


def test_schema_drift_counts_each_unparseable_payload_once():
    drift_df = payload_schema_drift(
        messages_df(
            *(
                make_message(offset, payload)
                for offset, payload in enumerate(UNPARSEABLE_PAYLOADS)
            )
        )
    )
    assert sorted_rows(drift_df) == [
        (
            None,
            "unreadable",
            False,
            len(UNPARSEABLE_PAYLOADS),
            time_from_noon(),
            time_from_noon(),
        )
    ]


JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**33), 2**33)
    | st.floats(-1e9, 1e9)
    | st.text(max_size=4)
)
JSON_MEMBERS = st.tuples(
    st.sampled_from([*FIELDS[1:], "other"]),
    JSON_SCALARS | st.lists(JSON_SCALARS, max_size=2),
)
JSON_OBJECTS = st.lists(JSON_MEMBERS, max_size=5).map(
    lambda members: "{"
    + ",".join(f'"{key}":{json.dumps(value)}' for key, value in members)
    + "}"
)
CORRUPTED_JSON = st.builds(
    lambda text, prefix_length, suffix: text[:prefix_length] + suffix,
    JSON_OBJECTS,
    st.integers(0, 80),
    st.text('{}[]", 1', max_size=2),
)


def parse_with_python(payload):
    try:
        record = json.loads(payload)
    except ValueError:
        record = None
    record = record if isinstance(record, dict) else {}
    quantity, price, is_test_event = (record.get(name) for name in FIELDS[1:])
    return (
        None,
        quantity if type(quantity) is int and -(2**31) <= quantity < 2**31 else None,
        float(price) if type(price) in (int, float) else None,
        is_test_event if type(is_test_event) is bool else None,
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(JSON_OBJECTS | CORRUPTED_JSON, min_size=40, max_size=40))
def test_parsing_matches_strict_json_parser(payloads):
    assert parse_payloads(*payloads) == [
        parse_with_python(payload) for payload in payloads
    ]
