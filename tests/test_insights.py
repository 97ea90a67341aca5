import hashlib
import json

from pyspark.sql import functions as F

from tests.building import (
    NOON,
    time_from_noon,
    error,
    make_insight,
    insights,
    stored_events_df,
)
from tests.comparing import assert_results_equal, sorted_rows
from tillstream.jobs.insights import refresh_insights, rescore_insights
from tillstream.operators.explainers import (
    RECOMMENDED_ACTIONS,
    BASELINE_PROVIDER,
    explain_by_template,
)
from tillstream.operators.insights import insight_backlog
from tillstream.operators.marts import anomaly_events
from tillstream.operators.model_explainer import ModelExplainer
from tillstream.operators.risk import insight_id, score_anomalies
from tillstream.schemas import INSIGHT_SCHEMA
from tillstream.sources.warehouse import Warehouse


def anomalies_df(*rows):
    return anomaly_events(stored_events_df(), stored_events_df(*rows))


def expected_insight_id(order_id, reason):
    return hashlib.sha256(f"{order_id}|{reason}".encode()).hexdigest()[:32]


def test_insight_id_hashes_order_id_and_reason():
    keys = [(None, None), ("ORD-1", None), ("Ö", "amount_mismatch")]
    df = anomalies_df(
        *(error(order_id=order_id, anomaly_reason=reason) for order_id, reason in keys)
    )
    assert sorted_rows(df.select("order_id", insight_id())) == [
        (key[0], expected_insight_id(*key)) for key in keys
    ]


def test_unknown_reasons_are_scored_by_keyword_and_capped():
    expected_scores = {
        "Data QUALITY": 55,
        "non_positive_quantity high_quantity high_value mismatch": 100,
        "": 35,
    }
    df = anomalies_df(
        *(error(amount=1, anomaly_reason=reason) for reason in expected_scores)
    )
    assert (
        dict(sorted_rows(score_anomalies(df), "anomaly_reason", "risk_score"))
        == expected_scores
    )


def test_template_explanation_handles_missing_values():
    explained_df = explain_by_template(
        insights(make_insight("1", anomaly_reason="", risk_level="odd"))
    )
    [(explanation, action)] = sorted_rows(
        explained_df, "anomaly_explanation", "recommended_action"
    )
    assert explanation.startswith("Order None was flagged for unknown anomaly. ")
    assert "with quantity None and order amount None. " in explanation
    assert action == RECOMMENDED_ACTIONS["LOW"]


def test_refresh_deduplicates_insights_and_is_idempotent(warehouse):
    existing_df = insights(
        make_insight("kept", order_id="explained", anomaly_reason="other")
    )
    warehouse.insights.append(existing_df)
    backlog_df = anomalies_df(
        error(order_id="explained", anomaly_reason="a"),
        error(order_id="A", anomaly_reason="a", time=None),
        error(order_id="A", anomaly_reason="a", amount=1),
        error(order_id="A", anomaly_reason="a", amount=1, quantity=30),
        error(order_id="A", anomaly_reason="b", time=None),
        error(order_id=None),
        error(order_id="None", time=time_from_noon(hours=1)),
    )
    first_run = refresh_insights(
        backlog_df, warehouse.insights, now=time_from_noon(days=1)
    )
    assert (first_run.fetched, first_run.written) == (6, 3)
    assert sorted_rows(
        first_run.inserted,
        "order_id",
        "anomaly_reason",
        "event_timestamp",
        "risk_score",
    ) == [
        ("A", "a", NOON, 60),
        ("A", "b", None, 65),
        ("None", None, time_from_noon(hours=1), 65),
    ]
    second_run = refresh_insights(backlog_df, warehouse.insights)
    assert (second_run.fetched, second_run.written) == (0, 0)
    assert_results_equal(
        warehouse.insights.read(), existing_df.union(first_run.inserted)
    )


def test_limited_refreshes_drain_backlog_despite_unmatched_null_order_ids(warehouse):
    backlog_df = anomalies_df(
        *[error(order_id=None, time=time_from_noon(hours=9))] * 3,
        error(order_id="old"),
        error(order_id="new", time=time_from_noon(hours=1)),
    )
    runs = [
        sorted_rows(
            refresh_insights(backlog_df, warehouse.insights, limit=2).inserted,
            "order_id",
        )
        for _ in range(3)
    ]
    assert runs == [[(None,), ("new",)], [("old",)], []]


def test_refresh_accepts_custom_explainer(warehouse):
    def stub_explainer(scored_df):
        return scored_df.withColumns(
            dict.fromkeys(INSIGHT_SCHEMA.names[-3:], F.lit("look"))
        )

    refresh_insights(
        anomalies_df(error()), warehouse.insights, explainer=stub_explainer
    )
    assert sorted_rows(
        warehouse.insights.read(), "risk_score", *INSIGHT_SCHEMA.names[-3:]
    ) == [(65, "look", "look", "look")]


def test_model_explainer_deduplicates_prompts_and_falls_back_on_invalid_responses(
    warehouse, tmp_path
):
    log_path = str(tmp_path / "prompts.txt")

    # Stub LLM that logs its prompts and returns canned responses.
    def stub_model(prompts):
        with open(log_path, "a") as log_file:
            log_file.write("".join(f"{prompt}\n" for prompt in prompts))
        response = json.dumps(
            {
                "explanation": "<order_id> cost <order_amount>.",
                "action": "Count <quantity>.",
            }
        )
        return [
            response if "toys" in prompt else "I would rather not."
            for prompt in prompts
        ]

    backlog_df = anomalies_df(
        error(order_id="ORD-A"),
        error(order_id="ORD-B"),
        error(order_id="ORD-C", category="tools"),
    )
    refresh_insights(
        backlog_df,
        warehouse.insights,
        explainer=ModelExplainer("stand-in", lambda: stub_model),
    )
    written = sorted_rows(
        warehouse.insights.read(), "order_id", *INSIGHT_SCHEMA.names[-3:]
    )
    assert written[:2] == [
        (order_id, f"{order_id} cost 20000.00.", "Count 1.", "stand-in")
        for order_id in ("ORD-A", "ORD-B")
    ]
    assert written[2][2:] == (RECOMMENDED_ACTIONS["MEDIUM"], BASELINE_PROVIDER)
    prompts = (tmp_path / "prompts.txt").read_text()
    assert len(prompts.splitlines()) == 2
    assert "ORD-" not in prompts


def test_rescore_updates_only_rows_with_stale_score_or_level(spark, tmp_path):
    first_target, second_target = (
        Warehouse(spark, str(tmp_path / name)).insights for name in ("once", "twice")
    )
    unchanged_rows = [
        make_insight("fine"),
        make_insight("also fine", quantity=20, risk_score=60, risk_level="MEDIUM"),
    ]
    existing_df = insights(
        make_insight("score", risk_score=40),
        make_insight("level", risk_level="HIGH"),
        *unchanged_rows,
    )

    updated_df = rescore_insights(existing_df, first_target)
    assert sorted_rows(
        updated_df,
        "insight_id",
        "old_risk_score",
        "old_provider",
        "risk_score",
        "model_provider",
    ) == [
        ("level", 35, "pilot", 35, BASELINE_PROVIDER),
        ("score", 40, "pilot", 35, BASELINE_PROVIDER),
    ]
    assert updated_df.filter("anomaly_explanation = 'old words'").isEmpty()
    assert_results_equal(
        first_target.read(),
        insights(*unchanged_rows).union(updated_df.select(*INSIGHT_SCHEMA.names)),
    )
    assert rescore_insights(first_target.read(), second_target).isEmpty()
    assert_results_equal(second_target.read(), first_target.read())


def test_backlog_counts_each_anomaly_under_exactly_one_status():
    existing_df = insights(
        make_insight("1", order_id="A"),
        make_insight("2", order_id="A"),
        make_insight("3", order_id="B", anomaly_reason="x"),
    )
    detected_df = anomalies_df(
        *(error(order_id=order_id) for order_id in ("A", "A", "B", "C", None))
    )
    assert sorted_rows(insight_backlog(detected_df, existing_df)) == [
        (NOON.date(), None, 5, 2, 1, 1, 1)
    ]
