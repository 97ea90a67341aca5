"""Unsupervised outlier scoring for orders, without labels, flags or rule thresholds.

Quantity, amount and price are log-transformed and converted to robust z-scores around their median. Quantity
and amount are scored per category, and price per product. Medians and quantile ranges are used because the
outliers themselves would skew a mean.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.learning.scales import log_magnitude
from tillstream.operators.lookups import join_lookup
from tillstream.sources.workspace import materialize

# Quantiles at -1, 0 and +1 standard deviations of a normal distribution.
_QUANTILES = [0.1587, 0.5, 0.8413]
_ACCURACY = 1_000
# Floor on the log-scale standard deviation (about 20%), so a discount on a fixed-price product is not extreme.
_MIN_STDDEV = 0.2
# Products with fewer orders have no reliable median and fall back to their category's price quantiles.
_MIN_PRODUCT_ORDERS = 3


def outlier_scores(facts: DataFrame) -> DataFrame:
    """Add `outlier_score`, the Euclidean norm of the order's robust z-scores. The score is always finite."""
    # Wrap the join key in a struct to make the join null-safe.
    orders = facts.withColumn("category_key", F.struct("category"))
    category_stats = orders.groupBy("category_key").agg(
        *(
            _log_quantiles(name).alias(f"usual_{name}")
            for name in ("quantity", "order_amount", "unit_price")
        )
    )
    product_stats = orders.groupBy("product_id").agg(
        F.when(F.count("*") >= _MIN_PRODUCT_ORDERS, _log_quantiles("unit_price")).alias(
            "product_price"
        )
    )
    enriched = join_lookup(
        orders, materialize(category_stats, "category-profiles"), ["category_key"]
    )
    enriched = join_lookup(
        enriched, materialize(product_stats, "product-profiles"), ["product_id"], "left"
    )
    z_scores = (
        _robust_z_score("quantity", F.col("usual_quantity")),
        _robust_z_score("order_amount", F.col("usual_order_amount")),
        _robust_z_score("unit_price", F.coalesce("product_price", "usual_unit_price")),
    )
    return enriched.select(
        *facts.columns, F.sqrt(sum(z * z for z in z_scores)).alias("outlier_score")
    )


def _log_quantiles(col_name: str) -> Column:
    return F.percentile_approx(log_magnitude(col_name), _QUANTILES, _ACCURACY)


def _robust_z_score(col_name: str, quantiles: Column) -> Column:
    low = quantiles[0]
    median = quantiles[1]
    high = quantiles[2]
    return (log_magnitude(col_name) - median) / F.greatest(
        (high - low) / 2, F.lit(_MIN_STDDEV)
    )
