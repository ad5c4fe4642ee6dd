"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Count all shingles and prune documents with too many that occur in no other document.
2. Deduplicate the remaining shingle sets, so identical sets become a single node.
3. Sort their shingles by ascending frequency (``ordering``).
4. Generate candidates with adaptive multi-match prefix filtering (``prefixes``).
5. Verify candidates by intersecting their sets in tiles of bounded size (``verification``).

A document's set holds its distinct n-grams of ``width`` words, with ASCII letters lowercased. A
shorter text becomes a single shingle. A null text or one without words has an empty set and matches
nothing. Two documents match if ``100 * intersection size >= percent * union size``. Shingles are
compared by 64-bit hashes.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.llm import ordering, prefixes, shingles, verification
from delaylake.llm.documents import DOCUMENT_KEY, key_columns, replicate_rows
from delaylake.llm.frames import stepwise
from delaylake.operators.components import connected_components
from delaylake.operators.lookup import Lookup
from delaylake.tables.scratch import interim, snapshot

_DEDUP_ORDER = "struct(doc_id IS NULL AS is_unnamed, doc_id, content_key)"


class JaccardJoinResult(NamedTuple):
    """All similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by its smallest document id. ``links`` has ``set_id``, ``other_set_id``
    (never the smaller) and ``similarity``. ``members`` has ``doc_id`` and ``set_id`` for every row.
    """

    links: DataFrame
    members: DataFrame


class _Candidates(NamedTuple):
    loners: DataFrame
    suspects: DataFrame
    sets: DataFrame
    prefixed: DataFrame
    neighbourhoods: DataFrame


def find_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Repeated rows that contain words match like any other duplicates. Rows with the same
    id but different texts are separate documents.
    """
    with stepwise(docs.sparkSession):
        candidates = _find_candidates(docs, width, percent)
        clustered = _with_representatives(candidates, percent).select(
            "doc_id", "size", "leader.doc_id"
        )
    all_docs = candidates.loners.select("doc_id", "size", "doc_id").union(clustered)
    return all_docs.toDF("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep only the row with the smallest id in each connected component, with all its columns."""

    def cluster_candidates() -> DataFrame:
        return _with_representatives(_find_candidates(docs, width, percent), percent)

    with stepwise(docs.sparkSession), interim(
        docs.sparkSession, cluster_candidates
    ) as clustered:
        keep_flag = F.expr(f"{_DEDUP_ORDER} <=> leader").cast("int").alias("copies")
        return replicate_rows(
            docs, clustered.select(*DOCUMENT_KEY, keep_flag), combine=F.max
        )


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> JaccardJoinResult:
    """Return every matching pair with its similarity. Edge cases follow ``find_near_duplicates``.

    A group of n distinct near-duplicates has up to n * n / 2 pairs. If only the groups matter, use
    ``find_near_duplicates``, which skips pairs that are already connected.
    """
    with stepwise(docs.sparkSession):
        candidates = _find_candidates(docs, width, percent)
        pairs = snapshot(
            verification.find_similar_pairs(
                candidates.neighbourhoods, candidates.prefixed, percent
            )
        )
    set_ids = candidates.sets.select(
        "set_key", "node", F.col("first.doc_id").alias("set_id")
    )
    for endpoint in ("src", "dst"):
        id_lookup = Lookup.measure(
            set_ids.drop("set_key").toDF(endpoint, f"{endpoint}_id")
        )
        pairs = id_lookup.joined_to(pairs, [endpoint])
    sorted_ids = F.array_sort(F.array("src_id", "dst_id"))
    members = Lookup.measure(set_ids).joined_to(candidates.suspects, ["set_key"])
    return JaccardJoinResult(
        pairs.select(
            sorted_ids[0].alias("set_id"),
            sorted_ids[1].alias("other_set_id"),
            "similarity",
        ),
        members.select("doc_id", "set_id").union(
            candidates.loners.select("doc_id", "doc_id")
        ),
    )


def _find_candidates(docs: DataFrame, width: int, percent: int) -> _Candidates:
    if width < 1 or percent not in range(1, 101):
        raise ValueError(
            "width must be positive, and percent a whole number from 1 to 100"
        )
    shingle_stats = snapshot(shingles.compute_shingle_stats(docs, width))
    is_candidate = F.expr(f"is_ambiguous OR 100 * (size - private) >= {percent} * size")
    texts = docs.select("doc_id", "text", *key_columns())
    texts = Lookup.measure(
        shingle_stats.filter(is_candidate).select("id_key")
    ).joined_to(texts, ["id_key"])
    shingled = snapshot(shingles.build_shingle_sets(texts, width))

    pruned_docs = shingle_stats.filter(~is_candidate).select(
        F.col("id_key").alias("doc_id"), "size"
    )
    singletons = pruned_docs.union(shingled.filter("size = 0").select("doc_id", "size"))
    candidate_docs = shingled.filter("size > 0")
    distinct_sets = snapshot(
        candidate_docs.groupBy("set_key", "size")
        .agg(
            F.expr(f"min({_DEDUP_ORDER}) AS first"),
            F.first("shingles").alias("shingles"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    prefixed = snapshot(
        prefixes.with_prefixes(
            ordering.order_shingles_by_frequency(distinct_sets), percent
        )
    )
    neighbourhoods = snapshot(prefixes.neighbourhoods(prefixed, percent))
    return _Candidates(
        singletons, candidate_docs, distinct_sets, prefixed, neighbourhoods
    )


def _with_representatives(candidates: _Candidates, percent: int) -> DataFrame:
    """Return each candidate document with its component's representative as ``leader``."""
    edges = verification.find_spanning_edges(
        candidates.neighbourhoods, candidates.prefixed, percent
    )
    set_components = snapshot(
        candidates.sets.join(connected_components(edges, []), "node", "left").select(
            "set_key", "first", F.coalesce("component", "node").alias("component")
        )
    )
    representatives = Lookup.store(
        set_components.groupBy("component").agg(F.min("first").alias("leader"))
    )
    set_representatives = representatives.joined_to(
        set_components, ["component"]
    ).select("set_key", "leader")
    return Lookup.store(set_representatives).joined_to(candidates.suspects, ["set_key"])
