"""Adaptive prefix filtering to generate candidates for a set similarity join.

Shingles are sorted by ascending frequency. A set of size n needs an overlap of ``ceil(t * n)`` with
any similar set, so the two share a shingle among the first ``n - ceil(t * n) + 1`` of each. If both
prefixes are extended by m - 1 shingles, they share m. Each set chooses its own m by trading off
longer posting lists against fewer candidates to verify (Wang, Li and Feng, "Can we beat the prefix
filtering?", SIGMOD 2012). A pair's required match count is the smaller m of the two.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.operators.lookup import Lookup

MAX_MATCHES = 6
# A shingle's postings are self-joined only if its document frequency is at most this.
MAX_PAIRED_HOLDERS = 32

# Joining one posting costs about as much as verifying this many shingles.
_SHINGLES_PER_POSTING = 16


def with_prefixes(ordered_sets: DataFrame, percent: int) -> DataFrame:
    """Choose the prefix of each set returned by ``ordering.order_shingles_by_frequency``.

    ``matches`` is the set's m, and ``holders`` is truncated to the prefix length. Sets with too few
    shared shingles to reach the similarity threshold are dropped.
    """
    return (
        ordered_sets.withColumn(
            "overlap", F.expr(f"int((size * {percent} + 99) div 100)")
        )
        .withColumn("slack", F.size("shingles") - F.col("overlap"))
        .filter("slack >= 0")
        .withColumn("matches", _optimal_match_count())
        .withColumn("holders", F.slice("holders", 1, F.col("slack") + F.col("matches")))
        .drop("overlap", "slack")
    )


def neighbourhoods(prefixed_sets: DataFrame, percent: int) -> DataFrame:
    """Return candidate groups (``pivot``, ``node``, ``size``) such that each similar pair shares one.

    If a similar pair's first common shingle is rare, the pair is found by counting prefix matches.
    Otherwise both sets are assigned to that shingle's pivot, the set with the highest centrality.
    This covers a large duplicate cluster with a few neighbourhoods without enumerating its pairs.
    """
    prefix = F.arrays_zip(
        "holders", F.slice("shingles", 1, F.size("holders")).alias("shingle")
    )
    rare_in_prefix = F.size(
        F.filter("holders", lambda doc_freq: doc_freq <= MAX_PAIRED_HOLDERS)
    )
    postings = (
        prefixed_sets.withColumns(
            {"shared": F.size("shingles"), "rare_in_prefix": rare_in_prefix}
        )
        .select("*", F.posexplode(prefix).alias("position", "posting"))
        .selectExpr(
            *("node", "size", "matches", "centrality", "posting.*"),
            "shared - position AS from_here",
            "shared - rare_in_prefix AS uncounted",
        )
    )
    is_rare = F.col("holders") <= MAX_PAIRED_HOLDERS
    match_groups = _group_by_matches(postings.filter(is_rare), percent)
    return match_groups.union(
        _group_by_pivot(postings.filter(~is_rare), percent)
    ).distinct()


def _max_partner_size(overlap_sql: str, percent: int) -> Column:
    """Return the largest candidate size that can meet the threshold with the given maximum overlap."""
    return F.expr(f"({overlap_sql}) * {100 + percent}L div {percent} - size")


def _optimal_match_count() -> Column:
    """Return the m with the lowest estimated cost; p postings yield at most p / m candidates."""

    def estimate_cost(matches: Column) -> Column:
        doc_freqs = F.slice("holders", 1, F.col("slack") + matches)
        n_postings = F.aggregate(
            doc_freqs, F.lit(0.0), lambda total, count: total + count - 1
        )
        verification_cost = n_postings / matches * F.col("size") / _SHINGLES_PER_POSTING
        return F.struct(
            (n_postings + verification_cost).alias("cost"), matches.alias("matches")
        )

    match_counts = F.sequence(F.lit(1), F.least(F.lit(MAX_MATCHES), "overlap"))
    return F.array_min(F.transform(match_counts, estimate_cost))["matches"]


def _group_by_matches(postings: DataFrame, percent: int) -> DataFrame:
    """Group each set with its candidates, keyed by the smallest node, so a clique forms one group.

    A pair with too few matches is kept only if its frequent shingles could supply the missing overlap.
    """
    postings = postings.withColumn(
        "max_partner", _max_partner_size("from_here + matches - 1", percent)
    )
    join_condition = """
        a.shingle = b.shingle AND a.node != b.node
        AND a.size <= b.max_partner AND b.size <= a.max_partner
    """
    can_reach_threshold = f"(count + uncounted) * {100 + percent} >= {percent} * (own.size + partner.size)"
    candidates = (
        postings.alias("a")
        .join(postings.alias("b").hint("merge"), F.expr(join_condition))
        .groupBy(
            F.struct("a.node", "a.size").alias("own"),
            F.struct("b.node", "b.size").alias("partner"),
            F.least("a.matches", "b.matches").alias("required"),
            F.least("a.uncounted", "b.uncounted").alias("uncounted"),
        )
        .count()
        .filter(f"count >= required OR {can_reach_threshold}")
    )
    members = F.array_append(F.collect_list("partner"), F.col("own"))
    return (
        candidates.groupBy("own")
        .agg(members.alias("members"))
        .select(F.array_min("members")["node"].alias("pivot"), F.inline("members"))
    )


def _group_by_pivot(postings: DataFrame, percent: int) -> DataFrame:
    postings = postings.filter(f"100L * from_here >= {percent} * size")
    postings = postings.withColumn(
        "max_partner", _max_partner_size("from_here", percent)
    )
    pivots = (
        postings.groupBy("shingle")
        .agg(
            F.max(F.struct("centrality", "node"))["node"].alias("pivot"),
            F.min("size").alias("smallest"),
            F.max("max_partner").alias("largest_wanted"),
            F.count("*").alias("prefixes"),
        )
        .filter("prefixes > 1")
    )
    return (
        Lookup.store(pivots)
        .joined_to(postings, ["shingle"])
        .filter("smallest <= max_partner AND size <= largest_wanted")
        .select("pivot", "node", "size")
    )
