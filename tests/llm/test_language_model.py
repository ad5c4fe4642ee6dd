"""Tests for the language model: exact counts, normalised probabilities and held-out scores."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylake.llm import language_model, log_bilinear
from delaylake.llm.language_model import Training, score_documents, train_language_model
from delaylake.llm.log_bilinear import LogBilinear
from tests.builders import stored_in_scratch, values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    collect_sorted,
    split_words,
)

SMALL_VOCAB_TRAINING = Training(own_classes=4, common_words=10, rounds=2)


def tokenize(text):
    return [*split_words(text, lower=True), ""]


def generate_predictable_text(seed):
    """Generate words from a near-deterministic Markov chain with uniform word frequencies."""
    rng = random.Random(seed)
    word_id = seed
    words = []
    for _ in range(300):
        word_id = (7 * word_id + 3) % 20 if rng.random() < 0.9 else rng.randrange(20)
        words.append(f"w{word_id}")
    return words


@pytest.mark.parametrize("training", [Training(), SMALL_VOCAB_TRAINING])
def test_edge_case_counts_and_base_scores_match_brute_force(
    odd_docs, no_broadcasts, training
):
    counts = Counter(
        t
        for _, text, source in EDGE_CASE_ROWS
        if source == "web"
        for t in tokenize(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = sort_null_safe(
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            math.fsum(
                math.log10((counts[token] + 1) / smoothed_total) for token in tokens
            ),
        )
        for doc_id, tokens in ((row[0], tokenize(row[1])) for row in EDGE_CASE_ROWS)
    )
    model = train_language_model(odd_docs.filter("source = 'web'"), training)
    actual = collect_sorted(score_documents(odd_docs, model))
    assert len(model.lexicon.tokens) <= training.common_words + 1
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-10
    )
    assert all(-math.inf < row[5] < 0 for row in actual)


def test_joins_only_rarest_words_without_affecting_scores(
    spark, no_broadcasts, monkeypatch
):
    def score_and_count_joined_words():
        model = train_language_model(docs.filter("source = 'web'"), training)
        with stored_in_scratch() as scratch_dfs:
            scores = collect_sorted(score_documents(docs, model))
        return scores, scratch_dfs[0].select(F.explode("rare")).count()

    # Synthetic text with 10 words at each frequency from 2 to 7. The end token occurs once.
    text = " ".join(
        f"w{count}-{n} " * count for count in range(2, 8) for n in range(10)
    )
    held_out_rows = [
        (1, None),
        (2, ""),
        (None, "W6-0 w2-0 unseen"),
        *[(3, "w4-1 w3-1")] * 2,
    ]
    docs = documents(spark, [(0, text), *((*row, "books") for row in held_out_rows)])
    training = Training(own_classes=4, common_words=10, rounds=1)

    scores, joined_count = score_and_count_joined_words()
    assert joined_count == 10 * (2 + 3) + 4 + docs.count()
    monkeypatch.setattr(language_model, "_RUNNERS_UP_PER_COMMON_WORD", 0)
    all_joined_scores, all_joined_count = score_and_count_joined_words()
    assert all_joined_count == joined_count + 10 * (4 + 5 + 6) + 3
    for row, all_joined_row in zip(scores, all_joined_scores, strict=True):
        assert row[:4] == all_joined_row[:4]
        assert row[4:] == pytest.approx(all_joined_row[4:], rel=1e-12)


def test_scoring_peak_memory_is_below_one_vector_per_token():
    model = LogBilinear.untrained(np.full(50, 0.02), context=2, dimensions=16, seed=0)
    targets = np.random.default_rng(0).integers(50, size=200_000)
    contexts = model.contexts_of(targets, np.array([0, len(targets)]))
    tracemalloc.start()
    try:
        model.log_probabilities(contexts, targets)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < len(targets) * model.dimensions * model.state.itemsize


def test_model_beats_unigram_baseline_on_held_out_text_and_is_order_sensitive(spark):
    train_df = documents(
        spark, [(n, " ".join(generate_predictable_text(n))) for n in range(600)]
    )
    held_out_words = generate_predictable_text(1000)
    held_out_df = documents(
        spark, enumerate(map(" ".join, [held_out_words, held_out_words[::-1]]))
    )
    scores_df = score_documents(held_out_df, train_language_model(train_df))
    (_, baseline, score), (_, reversed_baseline, reversed_score) = values(
        scores_df, "doc_id", "base_score", "score"
    )
    assert baseline == pytest.approx(reversed_baseline)
    assert reversed_score < baseline < 2 * score


def test_probabilities_sum_to_one_over_vocabulary_and_unknown_token(spark):
    words = [f"w{n}" for n in range(30) for _ in range(60 // (n + 1) - 1)]
    texts = [" ".join(random.Random(0).sample(words, len(words))), "w0"]
    model = train_language_model(
        documents(spark, enumerate(texts)), SMALL_VOCAB_TRAINING
    )
    lexicon = model.lexicon
    rare_counts = values(model.rare_counts.rows, "count")
    counts = np.append(lexicon.counts, rare_counts)
    classes = np.append(lexicon.classes, [lexicon.classes[-1]] * len(rare_counts))
    assert len(counts) == 30 + 2
    for context in ([0, 1], [3, len(lexicon.masses)]):
        class_log_probs = model.network.log_probabilities(
            np.array([context] * len(classes)), classes
        )
        assert (
            np.exp(class_log_probs) * (counts + 1) / lexicon.masses[classes]
        ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences_of_noise_contrastive_objective():
    rng = np.random.default_rng(0)
    num_tokens = log_bilinear._GROUP_TOKENS
    model = LogBilinear.untrained(np.full(5, 0.2), context=2, dimensions=3, seed=0)
    model.state[0] = rng.normal(0, 0.5, model.state.shape[1])
    contexts = rng.integers(6, size=(num_tokens, 2))
    targets = rng.integers(5, size=num_tokens)
    noise = rng.integers(5, size=(1, log_bilinear._NOISE_SAMPLES))

    def objective(weights):
        inputs, positions, outputs, biases = model._parts(weights)
        odds = np.exp(
            inputs[contexts].reshape(num_tokens, -1) @ positions @ outputs.T + biases
        )
        prob_real = odds / (odds + noise.size)
        return (
            np.log(prob_real[range(num_tokens), targets]).sum()
            + np.log1p(-prob_real[:, noise[0]]).sum()
        )

    weights = model.state[0].astype(float)
    steps = 1e-5 * np.eye(model.state.shape[1])
    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-5 for step in steps
    ]
    assert model._gradient(contexts, targets, noise) == pytest.approx(
        numerical_gradient, abs=1e-3
    )


def test_all_tokens_are_unknown_with_empty_training_set(spark, no_docs):
    scores_df = score_documents(
        documents(spark, [(1, "a b")]), train_language_model(no_docs)
    )
    assert collect_sorted(scores_df) == [(1, 3, 0, 0, 0.0, 0.0, 1.0)]
