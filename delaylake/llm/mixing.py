"""Resample sources to target weights using entropy balancing.

Finds the sampling rates (expected copies per document) that give each source its target word count
while minimising relative entropy to a uniform rate of 1, subject to a cap on each rate.
The solution is an exponential tilt: ``rate = min(cap, exp(tilt * size))``, with one tilt per source.
The tilts minimise the convex dual, whose gradient is each source's word count minus its target.
Newton's method solves for them, with one distributed aggregation per step over a size histogram.
The rates are then rounded to integer copy counts. Only built-in Spark functions are used.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.errors import DelayLakeError
from delaylake.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    replicate_rows,
    text_or_empty,
    word_count,
)
from delaylake.llm.frames import (
    constant,
    create_literal_df,
    partition_by_range,
    stepwise,
)
from delaylake.operators.frames import join_null_safe
from delaylake.operators.running import with_running_aggregates
from delaylake.tables.scratch import snapshot

Weights = Mapping[str | None, float]

MAX_SOURCES = 100_000

_CONTENT = ("text", "source")
_TOLERANCE = 1e-9
_MAX_STEPS = 200
_STARTS_TRIED = 32
# Fractional copies are stored as fixed-point integers so that their sums have no rounding error.
_ONE_COPY = 2**24


def list_sources(docs: DataFrame) -> list[str | None]:
    """Return distinct ``source`` values in code point order, null last. Raises above ``MAX_SOURCES``."""
    sources_df = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    sources = [row.source for row in sources_df.take(MAX_SOURCES + 1)]
    if len(sources) > MAX_SOURCES:
        raise DelayLakeError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return sources


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = 3,
    size_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan, one row per row of ``docs``, which must have a ``source`` column.

    The corpus word count is allocated to sources by weight. Each target is capped at ``max_copies``
    times its source's size, and the excess is redistributed. Sources without a weight are not
    sampled. Null is a regular source, with its weight keyed by ``None``. The output columns are
    ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (size times copies),
    ``source``, ``rate`` and ``copies``. A source's sampled word count differs from its target by at
    most about half its longest document.

    Tilting meets the targets by changing few documents, so it affects long ones most. A
    ``size_power`` below 1 reduces this bias; at 0 all documents in a source get the same rate.

    A null or empty text has size 0 and is sampled once if its source has a weight. Duplicate rows
    count separately, and null ids are allowed. The seed breaks ties between documents of equal
    size; the result is independent of input partitioning.
    """
    plan = _build_mix_plan(docs, weights, max_copies, size_power, seed)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = 3,
    size_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document by its ``plan_mix`` copy count, preserving all columns."""
    with stepwise(docs.sparkSession):
        return replicate_rows(
            docs, _build_mix_plan(docs, weights, max_copies, size_power, seed), _CONTENT
        )


def allocate_targets(
    sizes: Sequence[int], weights: Sequence[float], max_copies: int
) -> list[float]:
    """Allocate the total size by weight, capping each target at ``max_copies`` times its own size."""
    targets = [0.0] * len(sizes)
    weighted_indices = [index for index, weight in enumerate(weights) if weight > 0]
    words_left = float(sum(sizes))
    weight_left = math.fsum(weights)
    for index in sorted(
        weighted_indices, key=lambda index: sizes[index] / weights[index]
    ):
        share = weights[index] / max(weight_left, weights[index])
        targets[index] = min(words_left * share, float(max_copies * sizes[index]))
        words_left = words_left - targets[index]
        weight_left = weight_left - weights[index]
    return targets


def _build_mix_plan(
    docs: DataFrame, weights: Weights, max_copies: int, size_power: float, seed: int
) -> DataFrame:
    if (
        max_copies < 1
        or not 0 <= size_power <= 1
        or min(weights.values(), default=0) < 0
    ):
        raise ValueError(
            "need max_copies >= 1, size_power from 0 to 1 and no negative weight"
        )
    spark = docs.sparkSession
    with stepwise(spark):
        size = word_count(text_or_empty()).alias("size")
        doc_sizes = snapshot(
            docs.select("doc_id", *key_columns(_CONTENT), "source", size)
        )
        sources = list_sources(doc_sizes)
        source_rows = [
            {"source": name, "source_no": index} for index, name in enumerate(sources)
        ]
        source_lookup = F.broadcast(
            create_literal_df(spark, source_rows, "source: string, source_no: int")
        )
        doc_sizes = join_null_safe(doc_sizes, source_lookup, ["source"])
        histogram = snapshot(
            doc_sizes.groupBy("source_no", "size").agg(F.sum("size").alias("words"))
        )

        totals = dict(histogram.groupBy("source_no").agg(F.sum("words")).collect())
        sizes = [totals[index] for index in range(len(sources))]
        source_weights = [float(weights.get(name, 0)) for name in sources]
        targets = allocate_targets(sizes, source_weights, max_copies)
        rate = _solve_sampling_rate(histogram, sizes, targets, max_copies, size_power)

        rate_if_empty = (_lookup_by_source(source_weights) > 0).cast("double")
        doc_rates = doc_sizes.withColumn(
            "rate", F.when(F.col("size") > 0, rate).otherwise(rate_if_empty)
        )
        return _round_to_copies(doc_rates, targets, seed).withColumns(
            {
                "source_size": _lookup_by_source(sizes, "long"),
                "target": _lookup_by_source(targets),
            }
        )


def _lookup_by_source(values: Sequence, data_type: str = "double") -> Column:
    return constant(list(values), f"array<{data_type}>")[F.col("source_no")]


@dataclass
class _LagrangeMultiplier:
    """The dual variable for one source. Sources are disjoint, so the Hessian is diagonal."""

    target: float
    low: float
    high: float
    tilt: float = 0.0

    def improve(self, expected_words: float, curvature: float) -> bool:
        """Take a Newton step given the word count and curvature at ``tilt``; return False if converged.

        The cap makes the gradient non-smooth, so a step outside the bracket falls back to bisection.
        """
        residual = expected_words - self.target
        if abs(residual) <= _TOLERANCE * self.target:
            return False
        self.low, self.high = (
            (self.low, self.tilt) if residual > 0 else (self.tilt, self.high)
        )
        newton_tilt = self.tilt - residual / curvature if curvature else math.inf
        self.tilt = (
            newton_tilt
            if self.low < newton_tilt < self.high
            else (self.low + self.high) / 2
        )
        return True


def _solve_sampling_rate(
    histogram: DataFrame,
    sizes: Sequence[int],
    targets: Sequence[float],
    cap: int,
    size_power: float,
) -> Column:
    """Solve for the sampling rate of non-empty documents, as a function of ``source_no`` and ``size``."""
    # At or above this tilt, even a one-word document reaches the cap.
    max_tilt = math.log(cap) + 1
    duals = {
        index: _LagrangeMultiplier(
            target, min(math.log(target / size), 0) - 1, max_tilt
        )
        for index, (size, target) in enumerate(zip(sizes, targets))
        if 0 < target < cap * size * (1 - _TOLERANCE)
    }
    size_factor = F.pow("size", F.lit(size_power))
    non_empty = histogram.filter("size > 0")
    for _ in range(_MAX_STEPS):
        tilts = [
            duals[index].tilt if index in duals else max_tilt
            for index in range(len(sizes))
        ]
        rate = F.least(F.exp(_lookup_by_source(tilts) * size_factor), F.lit(float(cap)))
        expected_words = F.col("words") * rate
        curvature = F.when(rate < cap, expected_words * size_factor).otherwise(0.0)
        sums = (
            non_empty.groupBy("source_no")
            .agg(F.sum(expected_words), F.sum(curvature))
            .collect()
        )
        updated = [
            duals[index].improve(*stats) for index, *stats in sums if index in duals
        ]
        if not any(updated):
            return F.when(_lookup_by_source(targets) > 0, rate).otherwise(0.0)
    raise DelayLakeError(
        f"the mix did not reach its targets in {_MAX_STEPS} Newton steps"
    )


def _round_to_copies(
    doc_rates: DataFrame, targets: Sequence[float], seed: int
) -> DataFrame:
    """Add ``copies``, the rate rounded down or up by systematic sampling.

    The fractional rates form a running sum per source, ordered by size, and a document is rounded
    up whenever the sum crosses an integer. Rounding errors therefore cancel between documents of
    similar size, whereas with Bernoulli sampling they would accumulate. Each source tries a few
    evenly spaced start offsets and uses the one that comes closest to its target.
    """
    order_by = ["size", "draw", *DOCUMENT_KEY]
    doc_rates = doc_rates.withColumns(
        {
            "draw": F.xxhash64(F.lit(seed), *DOCUMENT_KEY),
            "fraction": F.round(F.col("rate") % 1 * _ONE_COPY).cast("long"),
        }
    )
    partitioned = partition_by_range(doc_rates, "source_no", *order_by)
    running_sums = snapshot(
        with_running_aggregates(
            partitioned, ["source_no"], F.col("range_no"), order_by, ["fraction"]
        )
    )

    def copy_count(start: Column | int) -> Column:
        carry = (F.coalesce("fraction_before", F.lit(0)) + start) % _ONE_COPY
        rounds_up = carry + F.col("fraction") >= _ONE_COPY
        return F.floor("rate").cast("int") + rounds_up.cast("int")

    starts = range(0, _ONE_COPY, _ONE_COPY // _STARTS_TRIED)
    sampled_words = (F.sum(F.col("size") * copy_count(start)) for start in starts)
    source_totals = running_sums.groupBy("source_no").agg(*sampled_words)
    best_starts = [
        min(
            zip(starts, totals),
            key=lambda candidate: abs(candidate[1] - targets[index]),
        )[0]
        for index, *totals in sorted(source_totals.collect())
    ]
    return running_sums.withColumn(
        "copies", copy_count(_lookup_by_source(best_starts, "long"))
    )
