"""Resample sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame functions.

Among all sampling rates that meet each source's target word count, those with the lowest relative entropy to a
uniform rate of 1 are `min(max_copies, exp(tilt * size))`, with one dual variable `tilt` per source. Long documents
are therefore the first to be repeated when a source is upsampled, and the first to be dropped when it is downsampled.

Documents are stratified by source and size. Newton's method and rounding run on the aggregated strata, so large
sources do not cause skew. The final sampling plan is applied to the documents with a single lookup join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.documents import document_id, text_or_empty, uniform
from tillstream.llm.offsets import add_cumulative_offset
from tillstream.operators.lookups import join_lookup
from tillstream.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 200
_CORRECTION_PASSES = 2


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `volume` times the input word count, with at most `max_copies` copies per document."""

    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "volume must not be negative and max_copies must be at least 1"
            )


def assign_round_robin_weights(
    docs_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights`, with sources in code point order, nulls last."""
    sources_df = (
        docs_df.select(F.col("source").cast("string"))
        .distinct()
        .withColumn("unnamed", F.isnull("source"))
    )
    partitioned_df = sources_df.repartitionByRange("unnamed", "source").withColumn(
        "range", F.spark_partition_id()
    )
    ranked_df = add_cumulative_offset(
        materialize(partitioned_df, "sources"),
        [],
        "range",
        ["unnamed", "source"],
        F.lit(1),
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked_df.select(
        "source",
        weight_array[(F.col("offset") % len(weights)).cast("int")].alias("weight"),
    )


def compute_mix_decisions(
    docs_df: DataFrame, weights_df: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute how many copies of each input row to include in the mix.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken` (sampled word count), `source`, `rate` and `copies`.

    `weights_df` has `source` and `weight` columns. The volume is allocated to sources by weight, and any shortfall
    caused by `max_copies` is redistributed to the other sources. Each source deviates from its target by less
    than the size of its longest document.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null and empty
    texts have size 0 and get no copies. Duplicate rows all count, and rows with the same id (including null),
    source and size are rounded identically. Other columns are ignored, and empty input produces empty output.
    """
    sizes_df = materialize(docs_df.select(*_stratum_and_id_columns()), "sizes")
    return _with_copies(
        sizes_df, _build_sampling_plan(sizes_df, weights_df, settings), settings
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        F.col("origin.source").alias("source"),
        "rate",
        "copies",
    )


def mix_documents(
    docs_df: DataFrame, weights_df: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each input row, with all its columns, as many times as `compute_mix_decisions` specifies."""
    plan_df = _build_sampling_plan(
        materialize(docs_df.select(*_stratum_and_id_columns()), "sizes"),
        weights_df,
        settings,
    )
    decisions_df = _with_copies(
        docs_df.select(*_stratum_and_id_columns(), F.struct("*").alias("row")),
        plan_df,
        settings,
    )
    return decisions_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _stratum_and_id_columns() -> list[Column]:
    # Wrap the source in a struct to make it a null-safe join key.
    source_key = F.struct(F.col("source").cast("string").alias("source"))
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return [source_key.alias("origin"), word_count.alias("size"), document_id()]


def _random_draw(settings: MixSettings) -> Column:
    return uniform("doc_id", F.lit(settings.seed))


def _with_copies(df: DataFrame, plan_df: DataFrame, settings: MixSettings) -> DataFrame:
    extra_copy = F.when(_random_draw(settings) <= F.col("last_lot"), 1).otherwise(0)
    joined_df = join_lookup(df, plan_df, ["origin", "size"], "left")
    return joined_df.withColumn("copies", (F.floor("rate") + extra_copy).cast("int"))


def _build_sampling_plan(
    sizes_df: DataFrame, weights_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each stratum's sampling rate and `last_lot`, the largest random draw for which it is rounded up."""
    strata_df = materialize(
        sizes_df.groupBy("origin", "size").agg(F.count("*").alias("documents")), "cells"
    )
    tilts_df = _solve_dual(
        strata_df,
        _compute_source_targets(strata_df, weights_df, settings),
        settings.max_copies,
    )
    rates_df = join_lookup(strata_df, tilts_df, ["origin"]).withColumn(
        "rate", _sampling_rate(settings.max_copies)
    )
    rounded_df = materialize(
        _round_stratum_counts(rates_df, settings.seed), "rounded-cells"
    )

    # Rank random draws only in partially rounded-up strata. A stratum of n rows is sorted in about sqrt(n) blocks.
    is_partial = F.col("rounded_up").between(1, F.col("documents") - 1)
    partial_strata_df = rounded_df.filter(is_partial).select(
        "origin", "size", "documents"
    )
    draws_df = join_lookup(sizes_df, partial_strata_df, ["origin", "size"]).withColumn(
        "lot", _random_draw(settings)
    )
    draws_df = draws_df.withColumn("block", F.floor(F.col("lot") * F.sqrt("documents")))
    ranked_draws_df = add_cumulative_offset(
        draws_df, ["origin", "size"], "block", ["lot"], F.lit(1)
    ).select("origin", "size", (F.col("offset") + 1).alias("rounded_up"), "lot")
    cutoff = F.when(F.col("rounded_up") == F.col("documents"), 1.0).otherwise(
        F.col("lot")
    )
    plan_df = rounded_df.join(
        ranked_draws_df, ["origin", "size", "rounded_up"], "left"
    ).withColumn("last_lot", cutoff)
    return materialize(
        plan_df.select("origin", "size", "source_size", "target", "rate", "last_lot"),
        "plan",
    )


def _compute_source_targets(
    strata_df: DataFrame, weights_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight increase until the sources below capacity cover the remaining volume.
    """
    weights_by_source = weights_df.groupBy(
        F.struct(F.col("source").cast("string").alias("source")).alias("origin")
    )
    source_sizes_df = strata_df.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    sources_df = source_sizes_df.join(
        weights_by_source.agg(F.max("weight").cast("double").alias("weight")),
        "origin",
        "left",
    )
    sources_df = materialize(
        sources_df.withColumn("weight", F.greatest("weight", F.lit(0.0))),
        "source-sizes",
    )

    capacity = F.col("source_size") * float(settings.max_copies)
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = (F.col("weight") > 0) & (
            F.col("weight") * words_per_weight >= capacity
        )
        totals = sources_df.agg(
            F.sum("source_size").alias("words"),
            F.count_if(is_capped).alias("exhausted"),
            F.sum(F.when(is_capped, capacity).otherwise(0.0)).alias("supplied"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if totals.exhausted <= prev_capped_count or not totals.open_weight:
            return sources_df.select(
                "origin",
                "source_size",
                F.least(capacity, F.col("weight") * words_per_weight).alias("target"),
            )
        words_per_weight = (
            settings.volume * totals.words - totals.supplied
        ) / totals.open_weight
        prev_capped_count = totals.exhausted


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    rate = F.when(F.col("size") == 0, 0.0).when(
        exponent >= math.log(max_copies), float(max_copies)
    )
    return rate.otherwise(F.exp(exponent))


def _solve_dual(
    strata_df: DataFrame, targets_df: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for the `tilt` of each source at which the dual gradient (expected words minus target) is zero.

    Sources are disjoint, so the Hessian is diagonal and one aggregation computes a Newton step for all of them.
    Steps are taken on the logarithm of the constraint, falling back to bisection if they leave the current bracket.
    """
    tilt = F.col("tilt")
    target = F.col("target")
    words = F.col("words")
    log_max_copies = math.log(max_copies)
    initial_tilt = F.when(target == 0, -math.inf).when(
        target >= F.col("source_size") * max_copies, log_max_copies
    )
    state_df = targets_df.withColumns(
        {
            "tilt": initial_tilt.otherwise(0.0),
            "low": F.least(F.lit(0.0), F.log(F.try_divide(target, "source_size"))),
            "high": F.lit(log_max_copies),
        }
    )

    expected_words = _sampling_rate(max_copies) * F.col("size") * F.col("documents")
    curvature = F.when(
        tilt * F.col("size") <= log_max_copies, expected_words * F.col("size")
    )
    converged = F.abs(words - target) <= F.greatest(target * _TOLERANCE, F.lit(0.01))
    bracket = {
        "low": F.when(words < target, tilt).otherwise(F.col("low")),
        "high": F.when(words > target, tilt).otherwise(F.col("high")),
    }
    newton_tilt = tilt - F.log(F.try_divide(words, target)) * F.try_divide(
        words, "curvature"
    )
    in_bracket = newton_tilt.between(F.col("low"), F.col("high"))
    next_tilt = (
        F.when(converged, tilt)
        .when(in_bracket, newton_tilt)
        .otherwise((F.col("low") + F.col("high")) / 2)
    )

    for _ in range(_MAX_NEWTON_STEPS):
        by_source = join_lookup(strata_df, state_df, ["origin"]).groupBy(
            *targets_df.columns, "tilt", "low", "high"
        )
        moments_df = by_source.agg(
            F.sum(expected_words).alias("words"), F.sum(curvature).alias("curvature")
        )
        state_df = materialize(
            moments_df.withColumns(bracket).withColumns(
                {"tilt": next_tilt, "settled": converged}
            ),
            "tilts",
        )
        if state_df.filter(~F.col("settled")).isEmpty():
            return state_df.select(*targets_df.columns, "tilt")
    raise ArithmeticError(f"the mix did not converge in {_MAX_NEWTON_STEPS} steps")


def _round_stratum_counts(strata_df: DataFrame, seed: int) -> DataFrame:
    """Compute `rounded_up`, the number of documents in each stratum whose sampling rate is rounded up.

    Systematic sampling in size order makes the rounding errors of adjacent strata cancel. Each correction pass
    then flips the rounding of the document whose size best matches its source's remaining deficit or surplus.
    """
    source_window = Window.partitionBy("origin")
    fractional_rate = F.col("rate") - F.floor("rate")

    def cumulative_sample_count(frame_end: int) -> Column:
        window = source_window.orderBy(F.desc("size")).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        expected_count = F.coalesce(
            F.sum(fractional_rate * F.col("documents")).over(window), F.lit(0.0)
        )
        return F.floor(expected_count + uniform("origin", F.lit(seed)))

    strata_df = strata_df.withColumn(
        "rounded_up",
        F.least("documents", cumulative_sample_count(0) - cumulative_sample_count(-1)),
    )
    for _ in range(_CORRECTION_PASSES):
        sampled_words = (
            F.floor("rate") * F.col("documents") + F.col("rounded_up")
        ) * F.col("size")
        strata_df = strata_df.withColumn(
            "missing", F.col("target") - F.sum(sampled_words).over(source_window)
        )
        new_count = F.col("rounded_up") + F.signum("missing").cast("long")
        residual = F.abs(F.abs("missing") - F.col("size"))
        reduces_error = (
            (fractional_rate > 0)
            & new_count.between(0, F.col("documents"))
            & (residual < F.abs("missing"))
        )
        best_size = F.min(F.when(reduces_error, F.struct(residual, "size"))).over(
            source_window
        )["size"]
        corrected_count = F.when(F.col("size") == best_size, new_count).otherwise(
            F.col("rounded_up")
        )
        strata_df = strata_df.withColumn("rounded_up", corrected_count)
    return strata_df.select(
        "origin", "size", "source_size", "target", "rate", "documents", "rounded_up"
    )
