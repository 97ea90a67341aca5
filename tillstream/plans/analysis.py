"""Plans for anomaly investigation and rule tuning."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import calibration, incidents, investigation, rings, tuning
from tillstream.plans.marts import anomaly_events
from tillstream.sources.warehouse import Warehouse


def anomaly_recent_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each anomaly with its customer's last seven days and its category's last hour of activity."""
    facts = Warehouse(spark, data_dir).facts.read()
    return investigation.anomaly_recent_context(anomaly_events(spark, data_dir), facts)


def anomaly_trend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per hour and reason, and flag spikes."""
    return investigation.anomaly_trend_spikes(anomaly_events(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw events priced a factor of five above or below their product's median."""
    return investigation.price_outliers(Warehouse(spark, data_dir).read_events())


def riskiest_customers(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """List the customers with the highest cumulative risk for review, with their valid order totals."""
    warehouse = Warehouse(spark, data_dir)
    return investigation.riskiest_customers(
        warehouse.insights.read(), warehouse.facts.read(), limit
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked by shared emails or IP addresses, with each group's large-order count."""
    return rings.linked_customer_groups(Warehouse(spark, data_dir).read_events())


def cluster_similar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster anomalies into incidents, separating each pattern's spikes from its baseline activity."""
    warehouse = Warehouse(spark, data_dir)
    return incidents.cluster_similar_anomalies(
        warehouse.facts.read(), warehouse.errors.read()
    )


def compare_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the detailed and coarse anomaly reasons assigned to the same events."""
    return tuning.compare_rule_sets(Warehouse(spark, data_dir).read_events())


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders flagged and the confirmed fraud detected for each pair of quantity and amount thresholds."""
    warehouse = Warehouse(spark, data_dir)
    return tuning.anomaly_threshold_sweep(
        warehouse.read_events(), warehouse.read_reviews()
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the orders and sales that the minute metrics would drop under several watermark delays."""
    return tuning.watermark_delay_sweep(Warehouse(spark, data_dir).facts.read())


def calibrate_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a high-value threshold per category and currency that is robust to outliers."""
    return calibration.calibrate_amount_limits(Warehouse(spark, data_dir).facts.read())
