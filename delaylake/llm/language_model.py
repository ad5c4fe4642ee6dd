"""Document scoring with a class-based log-bilinear language model trained on the corpus.

A text is tokenised into words, with ASCII letters lowercased, followed by an end token. A token's
probability is P(class | preceding classes), from the neural model, times P(token | class), with
add-one smoothing. The most frequent words each have their own class; other common words are
bucketed by log2 of their count; rare and unseen words share the last class. This keeps the network
small while probabilities sum to 1 over the vocabulary plus one unknown word.

A configurable number of common words is sent to the tasks. Scoring tasks also receive a bounded
cache of counts for the most frequent rare words (``runners_up``). All other counts stay in a table
that is joined during scoring. Words are identified by 64-bit hashes.
"""

import math
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from delaylake.llm.arrays import Words, to_list_array, lengths_to_offsets, segment_sums
from delaylake.llm.frames import stepwise
from delaylake.llm.log_bilinear import LogBilinear
from delaylake.llm.tasks import Batches, map_batches, split_batches
from delaylake.operators.lookup import Lookup
from delaylake.tables.scratch import snapshot_with_metrics, snapshot

_END_TOKEN = 0
_RUNNERS_UP_PER_COMMON_WORD = 3
_PARTIAL_SCORES = """
    doc_id long, n_tokens long, n_found long, log_counts double, log_classes double,
    rare array<long>
"""


@dataclass(frozen=True)
class Training:
    """Model and training hyperparameters.

    An epoch reads every document once, in ``rounds`` disjoint subsets. In each round, every task
    trains a local copy of the model, and the copies are then averaged, weighted by token count.
    """

    context: int = 2
    dimensions: int = 16
    own_classes: int = 1000
    common_words: int = 2**18
    epochs: int = 1
    rounds: int = 3
    seed: int = 0


class Lexicon(NamedTuple):
    """The common tokens in sorted order, with their counts and classes.

    Each array ends with a fallback entry for all other tokens. ``masses`` holds the sum of the
    add-one smoothed counts in each class.
    """

    tokens: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    masses: np.ndarray

    def entries(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's index in the lexicon arrays."""
        return _lookup_token_indices(self.tokens, tokens)


class RareTokenCache(NamedTuple):
    """Rare tokens with a count of at least ``least_count``, in the same layout as ``Lexicon``.

    These few tokens account for many of the rare-word occurrences, so looking them up in the task
    greatly reduces the rows to join. The choice of cached tokens does not affect any score.
    """

    tokens: np.ndarray
    counts: np.ndarray
    least_count: int

    def counts_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's count, or 0 if it is not cached."""
        return self.counts[_lookup_token_indices(self.tokens, tokens)]


class LanguageModel(NamedTuple):
    """A trained model. Its rare-word table is valid for the lifetime of the Spark application."""

    network: LogBilinear
    lexicon: Lexicon
    rare_counts: Lookup
    train_tokens: int
    runners_up: RareTokenCache


def train_language_model(
    docs: DataFrame, config: Training = Training()
) -> LanguageModel:
    """Count tokens and train the model on all rows. With empty input, every token is unseen."""
    texts = docs.select("doc_id", "text")
    with stepwise(docs.sparkSession):
        partial_counts = map_batches(
            texts.select("text"), _count_tokens, "token long, count long"
        )
        counts, totals = snapshot_with_metrics(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
            tokens=F.coalesce(F.sum("count"), F.lit(0)),
            different=F.count("*"),
        )
        histogram = _count_histogram(counts, config.common_words + 1)
        max_collected_words = config.common_words * (1 + _RUNNERS_UP_PER_COMMON_WORD)
        min_common_count = _min_common_count(histogram, config.common_words)
        min_cached_count = _min_common_count(histogram, max_collected_words)
        collected_counts = counts.filter(F.col("count") >= min_cached_count).toArrow()
        is_common = pc.field("count") >= min_common_count
        total_mass = totals["tokens"] + totals["different"] + 1
        lexicon = _build_lexicon(
            collected_counts.filter(is_common), total_mass, config.own_classes
        )
        rare_cache = _build_rare_token_cache(
            collected_counts.filter(~is_common), min_cached_count
        )
        frequencies = _class_frequencies(lexicon, totals["tokens"])
        network = LogBilinear.untrained(
            frequencies, config.context, config.dimensions, config.seed
        )
        for step in range(config.epochs * config.rounds):
            epoch, round_no = divmod(step, config.rounds)
            bucket = F.pmod(
                F.xxhash64(F.lit(config.seed + epoch), "doc_id"), config.rounds
            )
            round_texts = texts.filter(bucket == round_no)
            network = _train_round(round_texts, lexicon, network, config.seed + step)
    rare_counts = Lookup.measure(counts.filter(F.col("count") < min_common_count))
    return LanguageModel(network, lexicon, rare_counts, totals["tokens"], rare_cache)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row, with the log10 probability of its full text.

    The columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram baseline), ``score`` (from the model) and its
    ``perplexity``. Null or empty text is scored as just the end token. Duplicate rows and null ids
    are scored normally.
    """
    score_fn = partial(_score_classes, model.lexicon, model.runners_up, model.network)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with stepwise(docs.sparkSession):
        scored = map_batches(texts, score_fn, _PARTIAL_SCORES)
        scored = snapshot(scored.withColumn("row_no", F.monotonically_increasing_id()))
    rare_tokens = scored.select("row_no", F.explode("rare").alias("token"))
    # The measured size of the full rare-count table is an upper bound for this subset.
    uncached_counts = model.rare_counts.rows.filter(
        F.col("count") < model.runners_up.least_count
    )
    rare_sums = (
        replace(model.rare_counts, rows=uncached_counts)
        .joined_to(rare_tokens, ["token"])
        .groupBy("row_no")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    log_total_mass = math.log10(model.lexicon.masses.sum())
    return (
        scored.join(rare_sums, "row_no", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_found") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            F.lit(model.train_tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total_mass).alias("base_score"),
            (log_counts + F.col("log_classes")).alias("score"),
        )
        .withColumn("perplexity", F.pow(F.lit(10), -F.col("score") / F.col("n_tokens")))
    )


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's index into them, and the offsets of the texts."""
    words = Words.of(pc.ascii_lower(texts))
    distinct_tokens = np.append(words.vocabulary_hashes().view(np.int64), _END_TOKEN)
    codes = np.insert(words.codes, words.offsets[1:], len(distinct_tokens) - 1)
    return distinct_tokens, codes, words.offsets + np.arange(len(words.offsets))


def _count_tokens(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        distinct_tokens, codes, _ = _tokenise(batch["text"])
        yield pa.record_batch({"token": distinct_tokens, "count": np.bincount(codes)})


def _count_histogram(counts: DataFrame, limit: int) -> list[Row]:
    """Return the highest counts in descending order, with the number of tokens for each."""
    histogram = counts.groupBy("count").agg(F.count("*").alias("tokens"))
    return histogram.orderBy(F.desc("count")).take(limit)


def _min_common_count(histogram: list[Row], limit: int) -> int:
    """Return the lowest count cutoff in the histogram's range that keeps at most ``limit`` tokens.

    Tokens seen once are always rare, so the model can learn the probability of an unseen token.
    """
    min_count = 2
    for count, n_tokens in histogram:
        limit -= n_tokens
        if limit < 0:
            return count + 1
        min_count = max(count, 2)
    return min_count


def _lookup_token_indices(sorted_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return each token's index in ``sorted_tokens``, or the final fallback index if absent."""
    indices = np.searchsorted(sorted_tokens[:-1], tokens)
    return np.where(sorted_tokens[indices] == tokens, indices, len(sorted_tokens) - 1)


def _build_lexicon(common: pa.Table, total_mass: int, own_classes: int) -> Lexicon:
    common = common.sort_by("token")
    tokens = common["token"].to_numpy()
    counts = common["count"].to_numpy()
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    labels = np.where(
        ranks < own_classes, ranks, own_classes + np.log2(counts).astype(np.int64)
    )
    distinct_labels, classes = np.unique(labels, return_inverse=True)
    masses = np.bincount(classes, counts + 1)
    return Lexicon(
        np.append(tokens, 0),
        np.append(counts, 0),
        np.append(classes, len(distinct_labels)).astype(np.int32),
        np.append(masses, total_mass - masses.sum()),
    )


def _build_rare_token_cache(rare: pa.Table, min_count: int) -> RareTokenCache:
    rare = rare.sort_by("token")
    tokens, counts = (
        np.append(rare[name].to_numpy(), 0) for name in ("token", "count")
    )
    return RareTokenCache(
        tokens, counts.astype(np.min_scalar_type(counts.max())), min_count
    )


def _class_frequencies(lexicon: Lexicon, train_tokens: int) -> np.ndarray:
    counts = np.bincount(lexicon.classes, lexicon.counts)
    counts[-1] = train_tokens - counts.sum() + 1
    return counts / counts.sum()


def _train_round(
    texts: DataFrame, lexicon: Lexicon, network: LogBilinear, seed: int
) -> LogBilinear:
    """Train a model per task and average them in Spark, so the driver collects only one model."""
    train_fn = partial(_train_local_model, lexicon, network, seed)
    local_models = map_batches(
        texts.select("text"), train_fn, "cell long, value float, tokens long"
    )
    weighted_mean = F.sum(F.col("value").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    averaged = (
        local_models.groupBy("cell")
        .agg(weighted_mean.alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        network.with_state(averaged["value"].to_numpy()) if len(averaged) else network
    )


def _train_local_model(
    lexicon: Lexicon, network: LogBilinear, seed: int, batches: Batches
) -> Batches:
    network = network.with_state(network.state)
    n_tokens = 0
    rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
    for batch in split_batches(batches):
        distinct_tokens, codes, offsets = _tokenise(batch["text"])
        classes = lexicon.classes[lexicon.entries(distinct_tokens)][codes]
        network.learn(network.contexts_of(classes, offsets), classes, rng)
        n_tokens += len(classes)
    if n_tokens:
        param_indices = np.arange(network.state.size)
        weights = np.full(network.state.size, n_tokens)
        yield pa.record_batch(
            {"cell": param_indices, "value": network.state.ravel(), "tokens": weights}
        )


def _score_classes(
    lexicon: Lexicon, runners_up: RareTokenCache, network: LogBilinear, batches: Batches
) -> Batches:
    """Compute partial scores and list the uncached tokens, whose counts are joined in later."""
    for batch in split_batches(batches):
        distinct_tokens, codes, offsets = _tokenise(batch["text"])
        indices = lexicon.entries(distinct_tokens)
        classes = lexicon.classes[indices][codes]
        counts = (lexicon.counts[indices] + runners_up.counts_of(distinct_tokens))[
            codes
        ]
        log_probs = network.log_probabilities(
            network.contexts_of(classes, offsets), classes
        )
        log_classes = log_probs / math.log(10) - np.log10(lexicon.masses)[classes]
        is_uncached = counts == 0
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_found": segment_sums(~is_uncached, offsets),
                "log_counts": np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
                "log_classes": np.add.reduceat(log_classes, offsets[:-1]),
                "rare": to_list_array(
                    distinct_tokens[codes[is_uncached]],
                    lengths_to_offsets(is_uncached)[offsets],
                ),
            }
        )
