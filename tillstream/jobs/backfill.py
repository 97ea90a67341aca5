"""Backfill the fact and error tables from JSON Lines files, using the ingest job's validation rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from tillstream.functions.money import sum_money
from tillstream.functions.times import utc_date
from tillstream.operators.messages import parse_events
from tillstream.operators.quality import is_invalid, judge_events
from tillstream.rules import DEFAULT_RULES, Rules
from tillstream.schemas import build_schema
from tillstream.sources.event_files import EventFiles, read_lines
from tillstream.sources.tables import Layout
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.ingest import write_validated_events

BACKFILLED_FILES = Layout(
    "backfilled_files",
    build_schema(file=StringType(), batch_id=LongType(), planned_at=TimestampType()),
    "planned_date",
    "planned_at",
)
FILES_PER_BATCH = 20_000


def backfill_event_files(
    files: EventFiles,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Load all files not yet ingested into the warehouse. Malformed lines are quarantined.

    Each batch of files is recorded in a manifest table before it is loaded, so an interrupted backfill resumes
    with that batch and reruns are idempotent. Only one backfill may run at a time. Metrics are not updated;
    reconcile them afterwards to add the backfilled minutes.
    """
    manifest = warehouse.log(BACKFILLED_FILES)
    for table in (manifest, warehouse.facts, warehouse.errors):
        table.create()
    source_files_df = files.list(warehouse.spark)
    batch_id = manifest.read().agg(F.max("batch_id")).first()[0]
    while True:
        if batch_id is not None and not warehouse.errors.has_load(
            load_id := f"backfill-{batch_id}"
        ):
            entries = (
                manifest.read()
                .filter(F.col("batch_id") == batch_id)
                .select("file")
                .collect()
            )
            validated_df = judge_events(
                parse_events(
                    read_lines(warehouse.spark, [row.file for row in entries])
                ),
                rules,
            )
            write_validated_events(
                validated_df.withColumn("batch_id", F.lit(batch_id).cast("long")),
                warehouse,
                load_id,
            )

        pending_df = source_files_df.join(manifest.read(), "file", "anti")
        if pending_df.isEmpty():
            return
        batch_id = 0 if batch_id is None else batch_id + 1
        batch_metadata = {
            "batch_id": F.lit(batch_id).cast("long"),
            "planned_at": F.current_timestamp(),
        }
        manifest.append(
            pending_df.orderBy("file")
            .limit(files_per_batch)
            .withColumns(batch_metadata)
        )


def summarize_daily_loads(loaded_df: DataFrame) -> DataFrame:
    """Aggregate row counts, anomaly counts and valid gross sales by table and event date."""
    return loaded_df.groupBy(
        "stored_in", utc_date("event_timestamp").alias("event_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if("is_anomaly").alias("anomaly_count"),
        sum_money(F.when(~is_invalid(), F.col("order_amount"))).alias("gross_sales"),
    )
