"""Fraud ring detection: groups of customer accounts that share emails or IP addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.text import lower_trim
from tillstream.operators.components import EDGES_PER_TASK, connected_components
from tillstream.operators.lookups import join_lookup
from tillstream.operators.quality import is_large_order
from tillstream.rules import DEFAULT_RULES, Rules
from tillstream.sources.workspace import materialize


def linked_customer_groups(
    events: DataFrame,
    max_sharers: int = 20,
    rules: Rules = DEFAULT_RULES,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return each customer's group id (the minimum customer id), group size and the group's large-order count.

    Groups are connected components, so links are transitive. An unlinked customer forms a singleton group.
    """
    customer_events = events.filter(F.col("customer_id") != "")
    components = connected_components(
        build_customer_edges(customer_events, max_sharers), edges_per_task
    )
    customers = customer_events.groupBy("customer_id").agg(
        F.count_if(is_large_order(rules)).alias("flagged")
    )
    joined = customers.join(
        components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    )
    members = materialize(joined, "ring-members")

    # Most customers are unlinked, so exclude them from the final join.
    unlinked = members.filter(F.col("component").isNull())
    linked = members.filter(F.col("component").isNotNull())
    group_stats = linked.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("flagged").alias("group_flagged_events"),
    )
    enriched = join_lookup(
        linked, materialize(group_stats, "rings"), ["component"]
    ).drop("component", "flagged")
    return enriched.union(
        unlinked.select("customer_id", "customer_id", F.lit(1), "flagged")
    )


def build_customer_edges(events: DataFrame, max_sharers: int = 20) -> DataFrame:
    """Build edges (`left`, `right`) from each customer to the minimum customer id with the same email or IP address.

    This produces a star graph per identifier instead of all pairs. Identifiers shared by more than `max_sharers`
    customers are treated as gateway IPs or placeholders and produce no edges.
    """
    contacts = events.select(
        "customer_id", lower_trim("customer_email").alias("email"), "ip_address"
    )
    identifiers = (
        contacts.unpivot("customer_id", ["email", "ip_address"], "kind", "value")
        .filter("value != ''")
        .distinct()
    )
    # Keeping `max_sharers + 1` rows is enough to detect an identifier over the limit. Spark applies the row number
    # limit in each task before the shuffle, which avoids skew from hot keys such as gateway IPs.
    identifier_window = Window.partitionBy("kind", "value")
    ranked = identifiers.withColumn(
        "number", F.row_number().over(identifier_window.orderBy("customer_id"))
    )
    capped = ranked.filter(F.col("number") <= max_sharers + 1)
    edges = capped.select(
        F.col("customer_id").alias("left"),
        F.min("customer_id").over(identifier_window).alias("right"),
        F.count("*").over(identifier_window).alias("users"),
    )
    return edges.filter(
        (F.col("users") <= max_sharers) & (F.col("left") != F.col("right"))
    ).drop("users")
