"""Tests for the within-class softmax against a naive per-class reference."""

from itertools import pairwise

import numpy as np
import pytest

from playlog.llm import token_softmax
from playlog.llm.arrays import lengths_to_offsets, parent_indices
from playlog.llm.token_softmax import TokenSoftmax


def test_gradients_match_per_class_reference_for_any_example_count():
    rng = np.random.default_rng(0)
    class_sizes = np.array([1, 5, 700, 900, 1500, 300, 40])
    example_counts = np.array([3, 150, 8, 7, 1, 0, 1])
    offsets = lengths_to_offsets(class_sizes)
    classes = parent_indices(example_counts)
    weights = rng.normal(size=(offsets[-1], 32))
    biases = rng.normal(size=offsets[-1])
    hidden = rng.normal(size=(len(classes), 32))
    targets = rng.integers(class_sizes[classes])
    softmax = TokenSoftmax(weights, biases, offsets, len(classes))
    param_grads = np.full_like(softmax.table, np.nan)

    def record_grads_and_invalidate_params(tokens, grads):
        param_grads[tokens], softmax.table[tokens] = grads, np.nan

    hidden_grads = softmax.slopes(
        hidden, softmax.lay_out(classes, targets), record_grads_and_invalidate_params
    )
    for class_id, (start, end) in enumerate(pairwise(offsets)):
        in_class = classes == class_id
        exp_logits = np.exp(hidden[in_class] @ weights[start:end].T + biases[start:end])
        logit_grads = exp_logits / exp_logits.sum(axis=1, keepdims=True) - (
            targets[in_class, None] == np.arange(end - start)
        )
        assert param_grads[start:end] == pytest.approx(
            np.column_stack([logit_grads.T @ hidden[in_class], logit_grads.sum(axis=0)])
        )
        assert hidden_grads[in_class] == pytest.approx(logit_grads @ weights[start:end])


def test_run_sums_exactly_match_sequential_summation():
    terms = np.random.default_rng(1).random(700, np.float32)
    offsets = np.array([0, 1, 6, 200, 700])
    original_terms = terms.tolist()
    expected = [terms[start:end].cumsum()[-1] for start, end in pairwise(offsets)]
    assert token_softmax._sum_runs_in_order(terms, offsets[:-1]).tolist() == expected
    assert terms.tolist() == original_terms
