from tests.building import NOON, event, events, make_message, messages_df
from tests.comparing import sorted_rows
from tillstream.operators.insights import filter_flagged_events
from tillstream.operators.messages import parse_events
from tillstream.operators.quality import (
    filter_invalid_events,
    judge_events,
    judge_events_coarsely,
    filter_valid_events,
)
from tillstream.operators.risk import score_anomalies
from tillstream.rules import Rules
from tillstream.schemas import LINEAGE_COLUMNS

BULK = "unusually_high_quantity"
COSTLY = "high_value_order"
FAILED = "quality_rule_failed"

# Case name: (quantity, unit price, amount), status, reason, coarse reason, (score, level) or None if not flagged
CASES = {
    "ordinary": ((2, 10, 20), "valid", None, None, None),
    "below quantity limit": ((19, 10, 190), "valid", None, None, None),
    "at quantity limit": ((20, 10, 200), "valid", BULK, BULK, (60, "MEDIUM")),
    "below value limit": ((1, 4999.99, 4999.99), "valid", None, None, None),
    "at value limit": ((1, 5000, 5000), "valid", COSTLY, COSTLY, (65, "MEDIUM")),
    "at maximum": ((1, 10000, 10000), "valid", COSTLY, COSTLY, (65, "MEDIUM")),
    "over maximum": (
        (1, 10000.01, 10000.01),
        "invalid",
        COSTLY,
        COSTLY,
        (65, "MEDIUM"),
    ),
    "large and costly": ((25, 300, 7500), "valid", BULK, BULK, (90, "HIGH")),
    "largest quantity": ((2**31 - 1, 1e300, 5), "invalid", BULK, BULK, (60, "MEDIUM")),
    "zero quantity": (
        (0, 10, 0),
        "invalid",
        "non_positive_quantity",
        FAILED,
        (70, "MEDIUM"),
    ),
    "negative and costly": (
        (-1, 10, 6000),
        "invalid",
        "non_positive_quantity",
        COSTLY,
        (100, "HIGH"),
    ),
    "mismatch": ((2, 10, 21), "invalid", "amount_mismatch", FAILED, (55, "MEDIUM")),
    "tolerance met in doubles": ((1, 100, 100.05), "valid", None, None, None),
    "tolerance missed in doubles": (
        (1, 10, 10.05),
        "invalid",
        "amount_mismatch",
        FAILED,
        (55, "MEDIUM"),
    ),
    "price is not a number": (
        (1, float("nan"), 10),
        "invalid",
        "amount_mismatch",
        FAILED,
        (55, "MEDIUM"),
    ),
    "free item": ((1, 0, 0), "invalid", None, FAILED, (35, "LOW")),
    "missing quantity": ((None, 10, 10), "invalid", None, FAILED, (35, "LOW")),
    "nothing": ((None, None, None), "invalid", None, FAILED, (35, "LOW")),
}


def case_events():
    return events(
        *(
            event(
                event_id=name, quantity=quantity, unit_price=price, order_amount=amount
            )
            for name, ((quantity, price, amount), *_) in CASES.items()
        )
    )


def test_status_and_reason():
    actual = sorted_rows(
        judge_events(case_events()),
        "event_id",
        "quality_status",
        "anomaly_reason",
        "is_anomaly",
    )
    assert actual == sorted(
        (name, case[1], case[2], case[2] is not None) for name, case in CASES.items()
    )


def test_coarse_status_and_reason():
    actual = sorted_rows(
        judge_events_coarsely(case_events()),
        "event_id",
        "quality_status",
        "anomaly_reason",
    )
    assert actual == sorted((name, case[1], case[3]) for name, case in CASES.items())


def test_risk_score_and_level():
    scored_df = score_anomalies(filter_flagged_events(judge_events(case_events())))
    expected = sorted((name, *case[4]) for name, case in CASES.items() if case[4])
    assert sorted_rows(scored_df, "event_id", "risk_score", "risk_level") == expected


def test_every_event_is_either_valid_or_invalid():
    validated_df = judge_events(case_events())
    assert sorted_rows(
        filter_valid_events(validated_df).union(filter_invalid_events(validated_df)),
        "event_id",
    ) == [(name,) for name in sorted(CASES)]


def test_checks_return_null_for_null_input():
    validated_df = judge_events(events(event(quantity=None)))
    check_columns = (
        "computed_order_amount",
        "is_valid_quantity",
        "is_valid_amount",
        "is_amount_consistent",
    )
    assert sorted_rows(validated_df, *check_columns) == [(None, None, True, None)]


def test_event_time_currency_and_test_flag_do_not_affect_validation():
    validated_df = judge_events(
        events(event(event_time="soon", currency="XXX", is_test_event=True)), now=NOON
    )
    columns = ("quality_status", "is_anomaly", "event_timestamp", "ingestion_timestamp")
    assert sorted_rows(validated_df, *columns) == [("valid", False, None, NOON)]


def test_thresholds_are_configurable():
    validated_df = judge_events(
        events(event(20.0)), Rules(max_order_amount=10, high_amount=15)
    )
    assert sorted_rows(validated_df, "quality_status", "anomaly_reason") == [
        ("invalid", COSTLY)
    ]


def test_only_detailed_rules_normalize_dimensions_and_preserve_lineage():
    raw_event = event(
        customer_email=" A@Shop.example",
        category="Toys ",
        sales_channel=" WEB",
        currency="usd ",
    )
    parsed_df = parse_events(messages_df(make_message(7, raw_event)))
    columns = (
        "customer_email",
        "category",
        "sales_channel",
        "currency",
        *LINEAGE_COLUMNS,
    )
    assert sorted_rows(judge_events(parsed_df), *columns) == [
        ("a@shop.example", "toys", "web", "usd ", "sales", 0, 7, NOON)
    ]
    assert sorted_rows(judge_events_coarsely(parsed_df), *columns) == [
        ("a@shop.example", "Toys ", " WEB", "usd ", *[None] * 4)
    ]
