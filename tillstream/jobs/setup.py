"""Register warehouse tables and views in the Spark catalog for SQL clients and dashboards.

Catalog views must be defined in SQL, so `views/` reimplements the reports of `operators.marts` in Spark SQL.
"""

import json
import re
from dataclasses import dataclass
from datetime import datetime
from importlib.resources import files
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import to_utc
from tillstream.operators.grouping import union_by_name
from tillstream.operators.marts import NO_LEADER, SUMMARY_TEMPLATE
from tillstream.schemas import ANOMALY_COLUMNS
from tillstream.sources.files import join_path, get_qualified_path
from tillstream.sources.tables import LogTable
from tillstream.sources.warehouse import CURATED, Warehouse

VIEWS = (
    "realtime_kpis",
    "business_summary",
    "sales_trends",
    "anomaly_events",
    "insight_feed",
)
INITIAL_LOAD = "initial"


@dataclass(frozen=True)
class Namespaces:
    """Catalog database names for the curated tables and the reporting views."""

    curated: str = "curated"
    marts: str = "marts"

    def __post_init__(self) -> None:
        for name in (self.curated, self.marts):
            if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
                raise ValueError(f"{name!r} is not a plain database name")


DEFAULT_NAMESPACES = Namespaces()


def set_up_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
    as_of: datetime | None = None,
) -> Warehouse:
    """Create any missing databases and tables, and replace the views. Existing data is preserved.

    Writes through the returned warehouse are immediately visible in the catalog. The views use the current
    timestamp unless `as_of` pins them to a fixed time.
    """
    warehouse = Warehouse(
        spark, get_qualified_path(spark, warehouse_dir), namespaces.curated
    )
    for database in (namespaces.curated, namespaces.marts):
        # Dropping a database deletes its directory, so the tables are stored outside it.
        location = join_path(warehouse.folder, "_databases", database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(location)}"
        )
    for layout in CURATED:
        _register_table(warehouse.log(layout))
    for name in VIEWS:
        spark.sql(
            f"CREATE OR REPLACE VIEW {namespaces.marts}.{name} AS\n{_render_view_sql(name, namespaces, as_of)}"
        )
    return warehouse


def load_once(source: Warehouse, target: Warehouse) -> None:
    """Copy each curated table into `target`, skipping tables whose initial load has already completed."""
    for layout in CURATED:
        target.log(layout).append(source.log(layout).read(), INITIAL_LOAD)


def list_objects(
    spark: SparkSession, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """List each table and view with its column and row counts, excluding partition columns."""
    tables = [
        (
            layout.name,
            "table",
            spark.table(f"{namespaces.curated}.{layout.name}").select(
                *layout.schema.names
            ),
        )
        for layout in CURATED
    ]
    views = [
        (name, "view", spark.table(f"{namespaces.marts}.{name}")) for name in VIEWS
    ]
    summaries = (
        df.agg(
            F.lit(name).alias("object_name"),
            F.lit(object_type).alias("kind"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )
        for name, object_type, df in tables + views
    )
    return union_by_name(summaries)


def _register_table(table: LogTable) -> None:
    spark, name = table.spark, table.catalog_name
    if spark.catalog.tableExists(name):
        location = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        ).get("location", "")
        if urlsplit(unquote(location)) != urlsplit(table.path):
            raise ValueError(
                f"{name} is already registered at {location}, not at {table.path}"
            )
    has_existing_loads = table.exists()
    table.create()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.stored_schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({', '.join(table.folder_columns)}) LOCATION {_quote_sql_string(table.path)}"
    )
    if has_existing_loads:
        spark.catalog.recoverPartitions(name)


def _render_view_sql(name: str, namespaces: Namespaces, as_of: datetime | None) -> str:
    now = (
        "current_timestamp()"
        if as_of is None
        else f"TIMESTAMP '{to_utc(as_of).isoformat()}'"
    )
    params = {
        "curated": namespaces.curated,
        "now": now,
        # Partition pruning bound: rows from the last hour are never in a partition before the UTC date two hours ago.
        "first_day": f"date_from_unix_date(int(unix_seconds({now} - INTERVAL 2 HOURS) DIV 86400))",
        "anomaly_columns": ", ".join(ANOMALY_COLUMNS),
        "no_leader": NO_LEADER,
        "summary_format": SUMMARY_TEMPLATE.format(
            total_orders="%1$d",
            total_sales="%2$.2f",
            avg_order_value="%3$.2f",
            top_category="%4$s",
            top_channel="%5$s",
            anomaly_count="%6$d",
        ),
    }
    return _read_sql_template(name).format(
        recent_metrics=_read_sql_template("recent_metrics").format(**params), **params
    )


def _read_sql_template(name: str) -> str:
    return (files(__package__) / "views" / f"{name}.sql").read_text(encoding="utf-8")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
