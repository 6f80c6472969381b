"""A small neural network that predicts a token from its left and right context.

The context embeddings are concatenated and passed through one tanh layer. The softmax is factored into a class and
a token within the class (Goodman, "Classes for Fast Maximum Entropy Training", 2001), so the cost of an exact
probability is roughly the square root of the vocabulary size.
"""

import math
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

from playlog.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from playlog.llm.token_softmax import BatchLayout, GradientCallback, TokenSoftmax

BATCH_SIZE = 1024
# Each training step overwrites the CPU cache, so preparing batches in bulk is far cheaper than between steps.
BATCHES_AHEAD = 32


class Layers(NamedTuple):
    """Named views into a flat vector of parameters or their gradients."""

    embeddings: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray
    token_weights: np.ndarray
    token_biases: np.ndarray


class Batch(NamedTuple):
    """The inputs for one training step, with examples sorted by class.

    ``used`` holds the distinct context tokens, and ``slots`` encodes the contexts as indices into it. ``answers``
    holds the targets' flat indices in a class-by-example matrix.
    """

    used: np.ndarray
    slots: np.ndarray
    answers: np.ndarray
    layout: BatchLayout


def _unnormalized_softmax(
    weights: np.ndarray, biases: np.ndarray, hidden: np.ndarray
) -> np.ndarray:
    """Return the softmax numerators, with one column per example."""
    logits = weights @ hidden.T
    logits += biases[:, None]
    logits -= np.maximum.reduce(logits)
    return np.exp(logits, out=logits)


def _target_probabilities(
    weights: np.ndarray, biases: np.ndarray, hidden: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the softmax probability of each example's target."""
    exp_logits = _unnormalized_softmax(weights, biases, hidden)
    return exp_logits.take(
        targets * len(targets) + np.arange(len(targets))
    ) / np.add.reduce(exp_logits)


def _hidden_activations(layers: Layers, inputs: np.ndarray) -> np.ndarray:
    hidden = inputs @ layers.hidden_weights
    hidden += layers.hidden_biases
    return np.tanh(hidden, out=hidden)


def _adagrad(
    parameters: np.ndarray, accumulators: np.ndarray, grads: np.ndarray, lr: np.ndarray
) -> None:
    updates = np.square(grads)
    accumulators += updates
    np.divide(grads, np.sqrt(accumulators, updates), updates)
    updates *= lr
    parameters -= updates


def _as_row_view(table: np.ndarray) -> np.ndarray:
    """Return a view with one element per row, which NumPy copies far faster than a row of numbers."""
    return table.view(f"V{table.strides[0]}").ravel()


def _factorize_tokens(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct tokens and each input token's index among them, without sorting."""
    positions = np.arange(len(tokens))
    token_to_index = np.empty(tokens.max() + 1, np.intp)
    token_to_index[tokens] = positions
    unique_tokens = tokens.compress(token_to_index.take(tokens) == positions)
    token_to_index[unique_tokens] = positions[: len(unique_tokens)]
    return unique_tokens, token_to_index.take(tokens)


def _sum_by_slot(slots: np.ndarray, values: np.ndarray, n_slots: int) -> np.ndarray:
    """Sum the rows of ``values`` by slot, adding them in input order."""
    sums = np.zeros((n_slots, values.shape[1]), values.dtype)
    # Viewing the data as complex numbers adds two adjacent columns for the cost of one.
    view_dtype = (
        values.dtype
        if values.shape[1] % 2
        else np.promote_types(values.dtype, np.complex64)
    )
    for totals, column in zip(sums.view(view_dtype).T, values.view(view_dtype).T):
        np.add.at(totals, slots, column)
    return sums


def _sum_by_token(
    tokens: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct tokens and the sum of the rows of ``values`` for each."""
    unique_tokens, slots = _factorize_tokens(tokens)
    return unique_tokens, _sum_by_slot(slots, values, len(unique_tokens))


class WindowNetwork:
    """The network's architecture and computations. Token ids start at 0, and the padding id follows the last one.

    The next ``n_variants`` ids are predicted as token 0, but have their own context embeddings.
    """

    def __init__(
        self,
        token_counts: np.ndarray,
        radius: int,
        embedding_size: int,
        hidden_size: int,
        n_variants: int = 0,
    ):
        self.radius = radius
        self.padding = len(token_counts)
        self.n_variants = n_variants
        self._counts = np.maximum(token_counts, 1).astype(np.float64)
        # Binning by equal shares of square-root frequency puts frequent tokens into small classes.
        mass = np.sqrt(self._counts)
        cumulative_share = (np.cumsum(mass) - mass) / mass.sum()
        self._class_offsets = run_offsets(
            np.floor(cumulative_share * math.ceil(math.sqrt(len(mass)) / 2))
        )
        self._classes = np.pad(
            parent_indices(np.diff(self._class_offsets)), (0, 1 + n_variants)
        ).astype(np.uint16)
        self._places = np.pad(
            concat_ranges(0, np.diff(self._class_offsets)), (0, 1 + n_variants)
        )
        n_tokens = len(mass)
        n_classes = len(self._class_offsets) - 1
        self._shapes = (
            (n_tokens + 1 + n_variants, embedding_size),
            (2 * radius * embedding_size, hidden_size),
            (hidden_size,),
            (n_classes, hidden_size),
            (n_classes,),
            (n_tokens, hidden_size),
            (n_tokens,),
        )
        self._bounds = lengths_to_offsets(
            np.array([math.prod(shape) for shape in self._shapes])
        ).tolist()

    def _layers(self, flat: np.ndarray) -> Layers:
        spans = zip(pairwise(self._bounds), self._shapes)
        return Layers(
            *(flat[start:end].reshape(shape) for (start, end), shape in spans)
        )

    def initial_parameters(self, rng: np.random.Generator) -> np.ndarray:
        """Return initial parameters that predict each token by its unigram frequency."""
        parameters = np.zeros(self._bounds[-1], np.float32)
        layers = self._layers(parameters)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        n_inputs, n_outputs = layers.hidden_weights.shape
        layers.hidden_weights[:] = rng.normal(0, n_inputs**-0.5, (n_inputs, n_outputs))
        layers.class_biases[:] = np.log(
            np.add.reduceat(self._counts, self._class_offsets[:-1])
        )
        layers.token_biases[:] = np.log(self._counts)
        return parameters

    def windows(
        self, tokens: np.ndarray, offsets: np.ndarray, selected: np.ndarray
    ) -> np.ndarray:
        """Return the context window of each selected position within its document, excluding the centre token."""
        starts = np.arange(len(tokens)) + self.radius * parent_indices(np.diff(offsets))
        n_windows = len(tokens) + self.radius * len(offsets)
        padded = np.full(n_windows + 2 * self.radius, self.padding, np.int32)
        padded[self.radius :][starts] = tokens
        shifts = [shift for shift in range(2 * self.radius + 1) if shift != self.radius]
        return np.column_stack([padded[shift:][:n_windows] for shift in shifts]).take(
            starts[selected], axis=0
        )

    def by_class(self, tokens: np.ndarray) -> np.ndarray:
        """Return the indices that sort examples by class, which is the cheapest order to evaluate them in."""
        return np.argsort(self._classes.take(tokens), kind="stable")

    def log_probabilities(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context."""
        layers = self._layers(parameters)
        probs = np.empty((2, len(targets)), parameters.dtype)
        classes = self._classes.take(targets).astype(np.intp)
        positions = self._places.take(targets)
        splits = self._class_offsets[1:-1]
        softmaxes = list(
            zip(
                np.split(layers.token_weights, splits),
                np.split(layers.token_biases, splits),
            )
        )
        runs = pairwise(
            run_offsets(classes, np.arange(len(targets)) // BATCH_SIZE).tolist()
        )
        for batch_start, class_runs in groupby(
            runs, lambda run: run[0] - run[0] % BATCH_SIZE
        ):
            batch = slice(batch_start, batch_start + BATCH_SIZE)
            inputs = layers.embeddings.take(contexts[batch], axis=0)
            hidden = _hidden_activations(layers, inputs.reshape(len(inputs), -1))
            probs[0, batch] = _target_probabilities(
                layers.class_weights, layers.class_biases, hidden, classes[batch]
            )
            for start, end in class_runs:
                rows = hidden[start - batch_start : end - batch_start]
                probs[1, start:end] = _target_probabilities(
                    *softmaxes[classes[start]], rows, positions[start:end]
                )
        return np.log(np.maximum(probs, np.finfo(probs.dtype).tiny)).sum(
            axis=0, dtype=np.float64
        )

    def _batch(
        self, softmax: TokenSoftmax, contexts: np.ndarray, targets: np.ndarray
    ) -> Batch:
        order = self.by_class(targets)
        contexts = contexts.take(order, axis=0)
        targets = targets.take(order)
        classes = self._classes.take(targets).astype(np.intp)
        unique_tokens, slots = _factorize_tokens(contexts.astype(np.intp).ravel())
        target_indices = classes * len(targets) + np.arange(len(targets))
        return Batch(
            unique_tokens,
            slots,
            target_indices,
            softmax.lay_out(classes, self._places.take(targets)),
        )

    def _batches(
        self, softmax: TokenSoftmax, contexts: np.ndarray, targets: np.ndarray
    ) -> Iterator[Batch]:
        spans = [
            slice(start, start + BATCH_SIZE)
            for start in range(0, len(targets), BATCH_SIZE)
        ]
        for first_batch in range(0, len(spans), BATCHES_AHEAD):
            prefetch_spans = spans[first_batch : first_batch + BATCHES_AHEAD]
            yield from [
                self._batch(softmax, contexts[span], targets[span])
                for span in prefetch_spans
            ]

    def _slopes(
        self,
        layers: Layers,
        softmax: TokenSoftmax,
        batch: Batch,
        embeddings: np.ndarray,
        callback: GradientCallback,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding gradient per entry of ``batch.slots``, and the flat hidden and class layer gradients.

        ``embeddings`` holds the rows for ``batch.used``. Token layer gradients go to ``callback`` block by block.
        """
        inputs = embeddings.take(batch.slots, axis=0).reshape(len(batch.answers), -1)
        hidden = _hidden_activations(layers, inputs)
        logit_grads = _unnormalized_softmax(
            layers.class_weights, layers.class_biases, hidden
        )
        logit_grads /= np.add.reduce(logit_grads)
        logit_grads.ravel()[batch.answers] -= 1
        class_grads = logit_grads @ hidden, np.add.reduce(logit_grads, axis=1)
        hidden_deltas = logit_grads.T @ layers.class_weights
        hidden_deltas += softmax.slopes(hidden, batch.layout, callback)
        hidden_deltas *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)

        hidden_grads = inputs.T @ hidden_deltas, np.add.reduce(hidden_deltas)
        input_grads = np.matmul(
            hidden_deltas, layers.hidden_weights.T, out=inputs
        ).reshape(len(batch.slots), -1)
        return input_grads, np.concatenate(hidden_grads + class_grads, axis=None)

    def gradient(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over the examples."""
        layers = self._layers(parameters)
        softmax = TokenSoftmax(
            layers.token_weights, layers.token_biases, self._class_offsets, len(targets)
        )
        batch = self._batch(softmax, contexts, targets)
        embedding_grads = np.zeros_like(layers.embeddings)
        token_grads = np.empty_like(softmax.table)
        input_grads, dense_grads = self._slopes(
            layers,
            softmax,
            batch,
            layers.embeddings[batch.used],
            token_grads.__setitem__,
        )
        unique_tokens, sums = _sum_by_token(batch.used[batch.slots], input_grads)
        embedding_grads[unique_tokens] = sums
        return np.concatenate(
            [embedding_grads, dense_grads, token_grads[:, :-1], token_grads[:, -1]],
            axis=None,
        )

    def learn(
        self,
        parameters: np.ndarray,
        accumulators: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        lr: float,
    ) -> None:
        """Apply one in-place Adagrad update per `BATCH_SIZE` examples, in input order.

        Embeddings that do not appear in a batch's contexts have zero gradient and are skipped.
        """
        layers = self._layers(parameters)
        layer_accumulators = self._layers(accumulators)
        dense_slice = slice(self._bounds[1], self._bounds[-3])
        batch_size = min(len(targets), BATCH_SIZE)
        softmax = TokenSoftmax(
            layers.token_weights, layers.token_biases, self._class_offsets, batch_size
        )
        token_accumulators = np.column_stack(
            [layer_accumulators.token_weights, layer_accumulators.token_biases]
        )
        row_views = _as_row_view(layers.embeddings), _as_row_view(
            layer_accumulators.embeddings
        )
        lr_array = np.array(lr, parameters.dtype)

        def update_token_layer(token_slice: slice, grads: np.ndarray) -> None:
            _adagrad(
                softmax.table[token_slice],
                token_accumulators[token_slice],
                grads,
                lr_array,
            )

        for batch in self._batches(softmax, contexts, targets):
            embeddings = layers.embeddings.take(batch.used, axis=0)
            input_grads, dense_grads = self._slopes(
                layers, softmax, batch, embeddings, update_token_layer
            )
            _adagrad(
                parameters[dense_slice],
                accumulators[dense_slice],
                dense_grads,
                lr_array,
            )
            embedding_state = embeddings, layer_accumulators.embeddings.take(
                batch.used, axis=0
            )
            _adagrad(
                *embedding_state,
                _sum_by_slot(batch.slots, input_grads, len(batch.used)),
                lr_array,
            )
            for row_view, rows in zip(row_views, embedding_state):
                row_view.put(batch.used, rows.view(row_view.dtype))
        for destination, table in (
            (layers, softmax.table),
            (layer_accumulators, token_accumulators),
        ):
            destination.token_weights[:], destination.token_biases[:] = (
                table[:, :-1],
                table[:, -1],
            )
