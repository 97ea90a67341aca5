"""Repair and compact the curated tables.

Jobs that remove rows write to a new table and leave their input unchanged; readers cut over once the
result has been validated. These jobs reject a non-empty target.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators import repairs
from tillstream.operators.grouping import union_by_name
from tillstream.operators.metrics import get_latest_metrics
from tillstream.rules import Rules
from tillstream.sources.tables import LogTable
from tillstream.sources.warehouse import ERRORS, FACTS, Warehouse
from tillstream.sources.workspace import materialize


def compact_metrics(updates_df: DataFrame, target_table: LogTable) -> DataFrame:
    """Write the latest version of each metric row, and report the daily overcount from superseded versions."""
    target_table.fill(get_latest_metrics(updates_df))
    return repairs.compaction_report(updates_df, target_table.read())


def reconcile_metrics(
    facts_df: DataFrame, updates_df: DataFrame, target_table: LogTable
) -> DataFrame:
    """Write a metric log reconciled against the fact table, and return the groups that had discrepancies."""
    discrepancies_df = materialize(
        repairs.metric_discrepancies(facts_df, updates_df), "discrepancies"
    )
    target_table.fill(repairs.corrected_metrics(updates_df, discrepancies_df))
    return discrepancies_df.drop("correction")


def dedupe_loads(source: Warehouse, target: Warehouse) -> DataFrame:
    """Write facts and errors to `target`, deduplicated by message, and return the messages that had duplicates."""
    reports = []
    for layout in (FACTS, ERRORS):
        source_df = source.log(layout).read()
        duplicates_df = materialize(
            repairs.replayed_messages(source_df), "replayed-messages"
        )
        target.log(layout).fill(repairs.first_loads(source_df, duplicates_df))
        reports.append(
            duplicates_df.select(F.lit(layout.name).alias("table_name"), "*")
        )
    return union_by_name(reports)


def reprocess_errors(
    errors_df: DataFrame, fact_table: LogTable, new_error_table: LogTable, rules: Rules
) -> DataFrame:
    """Move the quarantined events that pass `rules` into `fact_table`, and return them.

    Facts are written first. If the job fails between the two writes, the next run skips the messages already
    in the fact table and only writes the remaining errors to `new_error_table`.
    """
    recovered_df = materialize(
        repairs.recovered_events(errors_df, fact_table.read(), rules),
        "recovered-events",
    )
    fact_table.append(recovered_df)
    new_error_table.fill(repairs.still_failing(errors_df, rules))
    return recovered_df
