"""Vector validation and Arrow-to-NumPy conversion."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row of `id` and `vector` (array of doubles) per non-null `vec_id`.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite component, are dropped.
    Repeated ids are deduplicated by keeping the lexicographically smallest vector.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    valid_vectors = vectors.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a matrix with one row each. Requires at least one vector, all of the same dimension."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
