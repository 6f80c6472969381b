"""Tests for WindowNetwork numerics and pseudo-likelihood scoring of held-out text."""

import math
import random
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from playlog.llm import pseudo_likelihood, window_network
from playlog.llm.pseudo_likelihood import (
    TrainingConfig,
    score_documents,
    train_masked_model,
)
from playlog.llm.window_network import WindowNetwork
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support.frames import in_order, get_physical_plan

N_TOKENS = 40


@pytest.fixture(scope="module")
def network():
    return WindowNetwork(
        1000 // np.arange(1, N_TOKENS + 1), radius=2, embedding_size=3, hidden_size=4
    )


@pytest.fixture(scope="module")
def parameters(network):
    rng = np.random.default_rng(0)
    return rng.normal(size=len(network.initial_parameters(rng)))


def test_token_probabilities_sum_to_one(network, parameters):
    contexts = np.tile([3, N_TOKENS, 0, 17], (N_TOKENS, 1))
    assert np.exp(
        network.log_probabilities(parameters, contexts, np.arange(N_TOKENS))
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network, parameters):
    rng = np.random.default_rng(1)
    contexts = rng.integers(N_TOKENS + 1, size=(30, 4))
    targets = np.sort(rng.integers(N_TOKENS, size=30))

    def loss(params):
        return -network.log_probabilities(params, contexts, targets).sum()

    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in np.eye(len(parameters)) * 1e-6
    ]
    assert network.gradient(parameters, contexts, targets) == pytest.approx(
        expected, abs=1e-5
    )


def test_training_step_matches_dense_adagrad_update(network, parameters):
    contexts = np.array([[3, N_TOKENS, 0, 17], [3, 3, 5, 6]])
    targets = np.array([1, 30])
    grads = network.gradient(parameters, contexts, targets)
    updated = parameters.copy()
    accumulator = parameters**0
    network.learn(updated, accumulator, contexts, targets, 0.1)
    assert accumulator == pytest.approx(1 + grads**2)
    assert updated == pytest.approx(parameters - 0.1 * grads / np.sqrt(accumulator))


def test_gradient_is_independent_of_example_order(network, parameters):
    rng = np.random.default_rng(2)
    contexts = rng.integers(N_TOKENS + 1, size=(30, 4))
    targets = rng.integers(N_TOKENS, size=30)
    per_example_grads = [
        network.gradient(parameters, contexts[[n]], targets[[n]]) for n in range(30)
    ]
    assert network.gradient(parameters, contexts, targets) == pytest.approx(
        sum(per_example_grads)
    )


def test_training_step_batches_class_softmaxes_and_allocates_nothing_for_unused_embeddings(
    monkeypatch,
):
    large_network = WindowNetwork(
        np.ones(400), radius=2, embedding_size=16, hidden_size=4, n_variants=2**16
    )
    params = large_network.initial_parameters(np.random.default_rng(0))
    accumulator = np.ones_like(params)
    targets = np.arange(0, 400, 10)
    monkeypatch.setattr(np, "exp", Mock(wraps=np.exp))
    tracemalloc.start()
    try:
        large_network.learn(
            params, accumulator, np.tile(targets[:, None], 4), targets, 0.1
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.exp.call_count == 2
    assert peak < params.nbytes / 2


def test_learn_applies_one_update_per_batch(network, parameters):
    rng = np.random.default_rng(4)
    batch_size = window_network.BATCH_SIZE
    targets = rng.integers(N_TOKENS, size=40 * batch_size + 1)
    contexts = rng.integers(N_TOKENS + 1, size=(len(targets), 4))
    expected = parameters.copy()
    expected_accumulator = parameters**0
    for start in range(0, len(targets), batch_size):
        grads = network.gradient(
            expected,
            contexts[start : start + batch_size],
            targets[start : start + batch_size],
        )
        expected_accumulator += grads**2
        expected -= 0.1 * grads / np.sqrt(expected_accumulator)
    updated = parameters.copy()
    accumulator = parameters**0
    network.learn(updated, accumulator, contexts, targets, 0.1)
    assert updated == pytest.approx(expected) and accumulator == pytest.approx(
        expected_accumulator
    )


def test_training_step_allocates_gradients_per_token_block(monkeypatch):
    large_network = WindowNetwork(
        np.ones(2**14), radius=2, embedding_size=16, hidden_size=32
    )
    params = large_network.initial_parameters(np.random.default_rng(0))
    targets = np.arange(0, 2**14, 32)
    monkeypatch.setattr(window_network, "_adagrad", Mock(wraps=window_network._adagrad))
    large_network.learn(
        params, np.ones_like(params), np.tile(targets[:, None], 4), targets, 0.1
    )
    grads = [call.args[2] for call in window_network._adagrad.call_args_list]
    assert sum(block.size for block in grads) > 2**14 * 33
    assert (
        max((block if block.base is None else block.base).size for block in grads)
        < 2**16
    )


def test_empty_batch_produces_no_update_or_scores(network, parameters):
    empty = np.zeros(0, int)
    updated = parameters.copy()
    contexts = network.windows(empty, np.array([0, 0]), empty)
    network.learn(updated, parameters**0, contexts, empty, 0.1)
    assert updated.tolist() == parameters.tolist()
    assert network.log_probabilities(updated, contexts, empty).tolist() == []


@pytest.mark.parametrize("width", [3, 16])
def test_sum_by_token_exactly_matches_sequential_sum(width):
    rng = np.random.default_rng(3)
    tokens = rng.integers(200, size=256)
    terms = rng.normal(size=(256, width)).astype(np.float32)
    expected = np.zeros((200, width), np.float32)
    np.add.at(expected, tokens, terms)
    unique_tokens, sums = window_network._sum_by_token(tokens, terms)
    assert (
        sorted(unique_tokens) == sorted(set(tokens))
        and sums.tolist() == expected[unique_tokens].tolist()
    )


@pytest.mark.parametrize("shift", [-200, 200])
def test_softmax_is_numerically_stable_for_extreme_float32_logits(
    network, parameters, shift
):
    contexts = np.tile([3, N_TOKENS, 0, 17], (N_TOKENS, 1))
    targets = np.arange(N_TOKENS)
    shifted = parameters.astype(np.float32)
    layers = network._layers(shifted)
    layers.class_biases[:] += shift
    layers.token_biases[:] += shift
    for method in (network.log_probabilities, network.gradient):
        assert method(shifted, contexts, targets) == pytest.approx(
            method(parameters, contexts, targets), abs=5e-3
        )


def test_context_window_excludes_target_token_and_other_documents(network):
    pad_id = network.padding
    assert network.windows(
        np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]), np.arange(4)
    ).tolist() == [
        [pad_id, pad_id, 2, 3],
        [pad_id, 1, 3, pad_id],
        [1, 2, pad_id, pad_id],
        [pad_id] * 4,
    ]


def generate_phrases(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic word pairs in which each word is predictable only from the other word of its pair."""
    return [
        f"{side}{number}"
        for number in rng.choices(range(20), k=count)
        for side in ("left", "right")
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        " ".join([*generate_phrases(rng, 100), f"rare{number}"])
        for number in range(600)
    ]
    return train_masked_model(
        documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS])),
        TrainingConfig(41, mask_rate=1),
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_or_junk_text(spark, model):
    rng = random.Random(1)
    words = generate_phrases(rng, 100)
    texts = map(" ".join, (words, rng.sample(words, len(words)), ["zzz", "%%%"] * 50))
    scores_df = score_documents(documents(spark, enumerate(texts)), model)
    fluent, shuffled, junk = in_order(scores_df, "pseudo_perplexity")
    # A unidirectional model could not reach a perplexity below sqrt(20).
    assert fluent < 2 and min(shuffled, junk) > 100
    assert "Exchange" not in get_physical_plan(scores_df)


def test_log_likelihood_is_sum_over_masked_positions(model):
    text = pa.array(["Left3 right3, left7"])
    tokens = model.tokens(text)[0].tolist()
    padded = [model.network.padding] * 2 + tokens + [model.network.padding] * 2
    windows = [
        np.array([padded[pos : pos + 2] + padded[pos + 3 : pos + 5]])
        for pos in range(4)
    ]
    log_probs = [
        model.network.log_probabilities(model.parameters, w, np.array([t]))[0]
        for w, t in zip(windows, tokens)
    ]
    assert model.log_likelihoods(text)[1] == pytest.approx(
        [sum(log_probs) - math.log(model.n_rare_tokens)], rel=1e-5
    )


def test_rare_tokens_are_scored_by_frequency_and_have_distinct_context_ids(spark):
    corpus_df = documents(
        spark, enumerate(["common " * 50, "word " * 22, "other " * 3, "once"])
    )
    small_model = train_masked_model(corpus_df, TrainingConfig(2, averagings=1))
    texts = ["common", "word", "other", "once", "unseen"]
    probs = np.exp(
        in_order(
            score_documents(documents(spark, enumerate(texts)), small_model),
            "log_likelihood",
        )
    )
    assert probs[1:] / probs[3] == pytest.approx([22, 3, 1, 1], rel=1e-4)
    assert probs[:4].sum() == pytest.approx(1, rel=1e-4)
    assert len(set(small_model.tokens(pa.array(texts))[0])) == len(texts)


def test_every_position_is_a_training_example(model, monkeypatch):
    monkeypatch.setattr(
        pseudo_likelihood, "TaskContext", Mock(get=lambda: Mock(partitionId=lambda: 0))
    )
    batches = [pa.record_batch({"text": ["left1 right1 " * 700, "left2"]})]
    assert pseudo_likelihood._descend(model, batches, TrainingConfig(), 0)[-1] == 1401


def test_scores_all_edge_case_rows(spark, model):
    long_text = "left1 right1 " * 150_000
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (7, "left1"), (7, "left1")]
    scores = in_order(score_documents(documents(spark, rows), model))
    assert [row[1:] for row in scores[:3]] == [(0, 0.0, None)] * 3
    assert all(-math.inf < log_likelihood < 0 for _, _, log_likelihood, _ in scores[3:])
    assert scores[-3][:2] == (None, 300_000) and scores[-2] == pytest.approx(scores[-1])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_tokens(spark, rows):
    corpus_df = documents(spark, rows)
    scores_df = score_documents(
        corpus_df, train_masked_model(corpus_df, TrainingConfig(averagings=1))
    )
    assert in_order(scores_df) == [(1, 0, 0.0, None)] * len(rows)
