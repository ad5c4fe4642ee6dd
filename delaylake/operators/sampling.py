"""Exact-size stratified sampling that is independent of input partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.operators.frames import row_hash
from delaylake.operators.lookup import Lookup
from delaylake.operators.running import with_running_aggregates
from delaylake.tables.scratch import snapshot_with_metrics, snapshot

COPIES_PER_TASK = 100_000
# Initial oversampling margin, in standard deviations above the target sample size.
MARGIN = 8.0

# Each stratum is hashed into 64 buckets, so a bitmask of its buckets fits in a long.
_CELLS = 64
_SIGNS = 8
_TOLERATED_COPIES = 3
_RANKING_BUCKETS = 1024


def stratified_sample(
    rows: DataFrame, strata_cols: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Randomly sample ceil(n / one_in) of the n rows in each stratum, without replacement.

    Each row gets a sort key from a seeded hash, and the lowest keys in each stratum are selected.
    Rows with keys above a threshold are filtered out first, so only the sample and a small margin
    are shuffled and ranked. If a stratum has too few candidates, the margin is increased.

    Duplicate rows have the same hash, so heavily duplicated rows are counted and each occurrence
    gets its own sort key. Rows that occur only two or three times are usually sampled together.
    """
    keyed_df = rows.withColumns(
        {"_stratum": row_hash(strata_cols), "_hash": row_hash(rows.columns, ~seed)}
    )
    strata_stats = Lookup.store(_compute_strata_stats(keyed_df, one_in))
    strata_count, has_heavy_duplicates = strata_stats.rows.selectExpr(
        "count(*)", "max(_repetitive != 0)"
    ).first()
    joined_df = strata_stats.joined_to(keyed_df, ["_stratum"])
    is_duplicate_heavy = F.getbit("_repetitive", _hash_cell()) == 1
    population = joined_df.filter(~is_duplicate_heavy).withColumn(
        "_copy", F.lit(1).cast("bigint")
    )
    if has_heavy_duplicates:
        row_counts = (
            joined_df.filter(is_duplicate_heavy).groupBy(joined_df.columns).count()
        )
        row_counts, metrics = snapshot_with_metrics(
            row_counts.toDF(*joined_df.columns, "_copies"), most=F.max("_copies")
        )
        population = population.union(
            _explode_duplicates(row_counts, metrics["most"]).select(population.columns)
        )
    sort_key = (
        F.shiftrightunsigned(row_hash([*rows.columns, "_copy"], seed), 11) / 2**53
    )
    population = population.withColumn("_ticket", sort_key).drop(
        "_hash", "_repetitive", "_copy"
    )

    margin = MARGIN
    while True:
        threshold = (F.col("_wanted") + margin * (F.sqrt("_wanted") + 1)) / F.col(
            "_size"
        )
        bucket = F.floor(F.col("_ticket") / threshold * _RANKING_BUCKETS)
        candidates = snapshot(
            population.filter(F.col("_ticket") < threshold).withColumn("_place", bucket)
        )
        complete_strata = (
            candidates.groupBy("_stratum", "_wanted").count().filter("count >= _wanted")
        )
        if complete_strata.count() == strata_count:
            break
        margin *= 4
    counted_df = candidates.withColumn("_one", F.lit(1))
    ranked_df = with_running_aggregates(
        counted_df, ["_stratum"], F.col("_place"), ["_ticket"], ["_one"]
    )
    return ranked_df.filter("coalesce(_one_before, 0) < _wanted").select(*rows.columns)


def _hash_cell() -> Column:
    return F.pmod(F.shiftright("_hash", _SIGNS), _CELLS).cast("int")


def _compute_strata_stats(keyed_df: DataFrame, one_in: int) -> DataFrame:
    """Return each stratum's size, target sample size and bitmask of duplicate-heavy hash buckets.

    Uses an AMS sketch (Alon, Matias and Szegedy, 1996), so no rows are compared. Each row hashes to
    +1 or -1, and the square of a bucket's sum estimates the sum of its squared row frequencies.
    """
    squared_sums = (
        F.pow(F.sum(2 * F.getbit("_hash", F.lit(bit)) - 1), 2) for bit in range(_SIGNS)
    )
    bucket_stats = keyed_df.groupBy("_stratum", _hash_cell().alias("cell")).agg(
        F.count("*").alias("size"),
        (sum(squared_sums) / _SIGNS / F.count("*")).alias("copies"),
    )
    return bucket_stats.groupBy("_stratum").agg(
        F.sum("size").alias("_size"),
        F.expr(f"(sum(size) + {one_in - 1}) div {one_in} AS _wanted"),
        F.expr(
            f"bit_or(if(copies > {_TOLERATED_COPIES}, shiftleft(1L, cell), 0)) AS _repetitive"
        ),
    )


def _explode_duplicates(row_counts: DataFrame, max_copies: int) -> DataFrame:
    """Emit one row per occurrence, numbered in ``_copy``. Large counts are split across tasks."""
    copies, start = F.col("_copies"), F.col("_first")
    chunks = row_counts.withColumn("_first", F.lit(1).cast("bigint"))
    if max_copies > COPIES_PER_TASK:
        chunk_starts = F.explode(F.sequence(start, copies, F.lit(COPIES_PER_TASK)))
        num_partitions = row_counts.sparkSession.sparkContext.defaultParallelism
        split_chunks = chunks.filter(copies > COPIES_PER_TASK).withColumn(
            "_first", chunk_starts
        )
        chunks = chunks.filter(copies <= COPIES_PER_TASK).unionByName(
            split_chunks.repartition(num_partitions)
        )
    end = F.least(copies, start + (COPIES_PER_TASK - 1))
    return chunks.withColumn("_copy", F.explode(F.sequence(start, end)))
