"""Streaming anomaly scoring and explanation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.explainers import Explainer, explain_by_template
from tillstream.operators.grouping import get_min_row_per_key, union_by_name
from tillstream.operators.insights import build_insights, filter_flagged_events
from tillstream.operators.messages import parse_events
from tillstream.operators.quality import judge_events
from tillstream.operators.risk import insight_id, score_anomalies
from tillstream.rules import DEFAULT_RULES, Rules
from tillstream.schemas import ANOMALY_COLUMNS
from tillstream.sources.tables import LogTable
from tillstream.streaming.runner import MicroBatch, StreamOptions, start_foreach_batch


def start_insights(
    messages: DataFrame,
    insights: LogTable,
    options: StreamOptions,
    rules: Rules = DEFAULT_RULES,
    explainer: Explainer = explain_by_template,
) -> list[StreamingQuery]:
    """Insert an insight for the first occurrence of each order and anomaly reason.

    Previously seen ids are kept in streaming state. The query also streams the insights table, reading each file
    once, to deduplicate against the batch job's output without scanning the table in every micro-batch.
    """
    insights.create()

    def write_batch(batch: MicroBatch) -> None:
        # A known id's marker row has a null timestamp, so it sorts first and suppresses the id's other rows.
        first_df = get_min_row_per_key(
            batch.rows, ["insight_id"], ["kafka_timestamp", -F.col("risk_score")]
        )
        batch.append_to(
            insights,
            build_insights(first_df.filter(F.col("is_known").isNull()), explainer),
        )

    anomalies = filter_flagged_events(judge_events(parse_events(messages), rules))
    scored_df = score_anomalies(
        anomalies.select(*ANOMALY_COLUMNS, "kafka_timestamp"), rules
    )
    scored_df = scored_df.withColumn("insight_id", insight_id())
    marked_df = union_by_name(
        [scored_df, _find_known_ids(scored_df, options.follow(insights, "insights"))]
    )
    return [
        start_foreach_batch(
            marked_df, "insights", write_batch, options, large_state=True
        )
    ]


def _find_known_ids(anomalies: DataFrame, stored: DataFrame) -> DataFrame:
    """Emit marker rows for the batch's ids that are stored or were seen earlier. Stored ids are dated to the epoch."""
    incoming_ids = anomalies.select(
        "insight_id", F.current_timestamp().alias("seen_at")
    )
    grouped_ids = incoming_ids.union(
        stored.select("insight_id", F.timestamp_seconds(F.lit(0)))
    ).groupBy("insight_id")
    return grouped_ids.agg(
        (F.min("seen_at") < F.max("seen_at")).alias("is_known")
    ).filter("is_known")
