"""Gradients of the within-class token softmax, for batches whose examples span many classes."""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from playlog.llm.arrays import lengths_to_offsets, run_offsets

# Parameters per block, sized so that they stay in the CPU cache with their gradients and squared sums for a whole step.
CACHED_PARAMETERS = 2**15
# NumPy uses pairwise summation for this many terms or more. It adds fewer sequentially, as a matrix product does.
PAIRWISE_TERMS = 8

GradientCallback = Callable[[slice, np.ndarray], None]


class BatchLayout(NamedTuple):
    """The layout of one batch in the buffers of a `TokenSoftmax`.

    Each example occupies ``widths`` elements of ``cells`` beginning at ``starts``, one per token in its class.
    ``answers`` holds the indices of the targets. The input, output and input gradient lists hold one view per
    class. ``lone`` holds the class id and row of each class with a single example.
    """

    cells: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    answers: np.ndarray
    inputs: list[np.ndarray]
    outputs: list[np.ndarray]
    input_slopes: list[np.ndarray]
    lone: list[tuple[int, int]]


def _sum_runs_in_order(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each run from left to right. Uses subtraction because NumPy regroups additions but not subtractions."""
    first_values = values[starts]
    values[starts] = -first_values
    sums = -np.subtract.reduceat(values, starts)
    values[starts] = first_values
    return sums


class TokenSoftmax:
    """A working copy of the token layer, with buffers for one batch. Each ``table`` row holds weights, then a bias.

    Training amplifies rounding errors, so all sums use the same order as a plain softmax over a single
    class's token-by-example matrix.
    """

    def __init__(
        self,
        weights: np.ndarray,
        biases: np.ndarray,
        class_offsets: np.ndarray,
        batch_size: int,
    ):
        self.table = np.column_stack([weights, biases])
        self._firsts = class_offsets[:-1]
        self._sizes = np.diff(class_offsets)
        self._tables = np.split(self.table, class_offsets[1:-1])
        self._inputs, self._input_slopes = np.ones(
            (2, batch_size, self.table.shape[1]), self.table.dtype
        )
        self._cells = np.empty(batch_size * self._sizes.max(), self.table.dtype)
        block_offsets = run_offsets(
            self._firsts * self.table.shape[1] // CACHED_PARAMETERS
        )
        grad_buffer = np.empty_like(
            self.table[: np.diff(class_offsets[block_offsets]).max()]
        )
        self._blocks = []
        for class_start, class_end in pairwise(block_offsets.tolist()):
            token_start, token_end = class_offsets[[class_start, class_end]].tolist()
            grads = grad_buffer[: token_end - token_start]
            grads_by_class = np.split(
                grads, class_offsets[class_start + 1 : class_end] - token_start
            )
            self._blocks.append(
                (
                    slice(class_start, class_end),
                    slice(token_start, token_end),
                    grads,
                    grads_by_class,
                )
            )

    def lay_out(self, classes: np.ndarray, places: np.ndarray) -> BatchLayout:
        """Build the layout from the targets' sorted classes and within-class indices, without modifying buffers."""
        widths = self._sizes.take(classes)
        counts = np.bincount(classes, minlength=len(self._sizes))
        offsets = lengths_to_offsets(widths)
        row_offsets = lengths_to_offsets(counts)
        row_slices = [
            slice(start, end) for start, end in pairwise(row_offsets.tolist())
        ]
        spans = zip(pairwise(offsets[row_offsets].tolist()), self._sizes.tolist())
        return BatchLayout(
            self._cells[: offsets[-1]],
            offsets[:-1],
            widths,
            offsets[:-1] + places,
            [self._inputs[span] for span in row_slices],
            [self._cells[start:end].reshape(-1, size) for (start, end), size in spans],
            [self._input_slopes[span] for span in row_slices],
            [
                (class_id, row_slices[class_id].start)
                for class_id in np.flatnonzero(counts == 1).tolist()
            ],
        )

    def _forward(self, hidden: np.ndarray, layout: BatchLayout) -> None:
        """Write the logit gradients to ``layout.cells``. Each softmax step is a single pass over all classes."""
        buffer = layout.cells
        starts = layout.starts
        widths = layout.widths
        self._inputs[: len(hidden), :-1] = hidden
        for inputs, table, logits in zip(layout.inputs, self._tables, layout.outputs):
            if len(inputs) > 1:
                inputs.dot(table.T, logits)
        # Handle single-example classes separately, because vectors and matrices are summed in different orders.
        for class_id, row in layout.lone:
            table = self._tables[class_id]
            np.add(
                table[:, :-1] @ hidden[row], table[:, -1], layout.outputs[class_id][0]
            )
        buffer -= np.maximum.reduceat(buffer, starts).repeat(widths)
        np.exp(buffer, out=buffer)
        totals = _sum_runs_in_order(buffer, starts)
        for class_id, row in layout.lone:
            totals[row] = np.add.reduce(layout.outputs[class_id][0])
        buffer /= totals.repeat(widths)
        buffer[layout.answers] -= 1

    def slopes(
        self, hidden: np.ndarray, layout: BatchLayout, callback: GradientCallback
    ) -> np.ndarray:
        """Return the gradients of the hidden activations, in a buffer that the next batch overwrites.

        The table's gradients are passed to ``callback`` one block of tokens at a time, while still in the CPU cache.
        The callback may update those rows of the table. The next block overwrites the gradients.
        """
        self._forward(hidden, layout)
        class_views = list(
            zip(layout.inputs, self._tables, layout.outputs, layout.input_slopes)
        )
        for class_slice, token_slice, block_grads, grads_by_class in reversed(
            self._blocks
        ):
            for (inputs, table, logit_grads, input_grads), grads in zip(
                class_views[class_slice], grads_by_class
            ):
                logit_grads.dot(table, input_grads)
                logit_grads.T.dot(inputs, grads)
                if len(logit_grads) >= PAIRWISE_TERMS:
                    np.add.reduce(logit_grads.T.copy(), axis=1, out=grads[:, -1])
            callback(token_slice, block_grads)
        return self._input_slopes[: len(hidden), :-1]
