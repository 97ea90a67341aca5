"""Generate missing insights and keep existing ones consistent with the scoring rules."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.explainers import Explainer, explain_by_template
from tillstream.operators.insights import (
    build_insights,
    get_pending_anomalies,
    rescore_stale_insights,
)
from tillstream.operators.marts import anomaly_events
from tillstream.rules import DEFAULT_RULES, Rules
from tillstream.sources.connectors import ExternalWarehouse
from tillstream.sources.tables import LogTable, Table
from tillstream.sources.warehouse import ERRORS, FACTS, INSIGHTS, Warehouse
from tillstream.sources.workspace import materialize

logger = logging.getLogger(__name__)

DEFAULT_LIMIT = 100


@dataclass(frozen=True)
class RefreshResult:
    """Counts of pending anomaly rows fetched (including duplicates) and insights written, plus the inserted rows."""

    fetched: int
    written: int
    inserted: DataFrame


def refresh_insights(
    anomalies_df: DataFrame,
    insight_table: Table,
    limit: int | None = None,
    rules: Rules = DEFAULT_RULES,
    explainer: Explainer = explain_by_template,
    now: datetime | None = None,
) -> RefreshResult:
    """Insert insights for all pending anomalies, or only the `limit` most recent. Existing rows are unchanged."""
    insight_table.create()
    pending_df = get_pending_anomalies(anomalies_df, insight_table.read(), limit, rules)
    new_insights_df = materialize(
        build_insights(pending_df, explainer, now, keep=["anomaly_rows"]),
        "new-insights",
    )
    fetched_count, written_count = new_insights_df.agg(
        F.zeroifnull(F.sum("anomaly_rows")), F.count("*")
    ).first()
    insight_table.append(new_insights_df)
    logger.info(
        "fetched %d unexplained anomalies and wrote %d insights",
        fetched_count,
        written_count,
    )
    return RefreshResult(
        fetched_count, written_count, new_insights_df.drop("anomaly_rows")
    )


def explain_stored_anomalies(
    warehouse: Warehouse | ExternalWarehouse,
    limit: int | None = None,
    rules: Rules = DEFAULT_RULES,
    explainer: Explainer = explain_by_template,
    now: datetime | None = None,
) -> RefreshResult:
    """Run `refresh_insights` on the fact and error tables of a file-based or external warehouse."""
    fact_table = warehouse.log(FACTS)
    error_table = warehouse.log(ERRORS)
    fact_table.create()
    error_table.create()
    anomalies_df = anomaly_events(fact_table.read(), error_table.read())
    return refresh_insights(
        anomalies_df, warehouse.log(INSIGHTS), limit, rules, explainer, now
    )


def rescore_insights(
    df: DataFrame,
    target_table: LogTable,
    rules: Rules = DEFAULT_RULES,
    explainer: Explainer = explain_by_template,
) -> DataFrame:
    """Copy insights to a new `target_table`, replacing those whose score or level changes under `rules`.

    Returns the rescored insights, with regenerated text, alongside their previous values.
    """
    rescored_df = materialize(
        rescore_stale_insights(df, rules, explainer), "rescored-insights"
    )
    target_table.fill(
        df.join(rescored_df, "insight_id", "left_anti").unionByName(
            rescored_df.select(*df.columns)
        )
    )
    return rescored_df
