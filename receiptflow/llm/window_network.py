"""A small neural network that predicts a masked token from its left and right context.

Context embeddings pass through one softsign layer. One softmax then predicts the token class, and
another the token within that class. Frequent tokens have low ids and belong to small classes.

The cost of a two-level softmax scales with the square root of the vocabulary size, which grows with
the corpus. Beyond ``FLAT_CLASSES``, the hierarchy therefore gains levels: a class group is predicted
before the class, and tokens in later classes use a binary tree. See Morin and Bengio, "Hierarchical
Probabilistic Neural Network Language Model" (2005). Probabilities are always exactly normalised.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, cached_property, lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Must be a perfect square to align with a class group boundary.
FLAT_CLASSES = 64
_ROWS_AT_ONCE = 1440
# OpenBLAS skips operand packing for matrix multiplications with up to this many terms. For narrow
# matrices, packing takes about as long as the arithmetic.
_TERMS_AT_ONCE = 10**6
_WEIGHTS_PER_BLOCK = 2**15
_CACHE_LINE_BYTES = 64


class SoftmaxPath:
    """The softmax levels shared by a set of classes, stacked so that one matmul computes them all.

    Each level has a slice of the network's ``outputs``. At every level but the last, all tokens share
    a target row, selected by ``taken``. At the last, the row is the token id or class plus ``offset``.
    """

    def __init__(
        self,
        first_class: int,
        outputs: list[slice],
        choices: list[int],
        first_label: int,
    ):
        self.first_class = first_class
        self.outputs = outputs
        sizes = [level.stop - level.start for level in outputs]
        self.levels = [
            slice(*bounds) for bounds in pairwise(accumulate(sizes, initial=0))
        ]
        target_rows = [
            level.start + choice for level, choice in zip(self.levels, choices)
        ]
        self.taken = slice(
            target_rows[0],
            target_rows[-1] + 1,
            max(target_rows[-1] - target_rows[0], 1),
        )
        self.offset = self.levels[-1].start - first_label
        self.adder = np.repeat(np.eye(len(sizes), dtype=np.float32), sizes, axis=1)
        self.size = sum(sizes)


@dataclass(frozen=True)
class Shape:
    """Network dimensions, with ``reach`` context tokens on each side of the target.

    Class ``c`` starts at token id ``growth * c**2``.
    """

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    classes: int = 64
    growth: int = 2

    def holding(self, ids: int) -> "Shape":
        """Return a copy with classes added as needed to cover ``ids`` token ids."""
        return replace(
            self, classes=max(self.classes, math.ceil(math.sqrt(ids / self.growth)))
        )

    @property
    def vocabulary(self) -> int:
        """The vocabulary size, also used as the padding id for positions outside the text."""
        return self.growth * self.classes**2

    @cached_property
    def class_starts(self) -> np.ndarray:
        return self.growth * np.arange(self.classes + 1) ** 2

    @cached_property
    def group_starts(self) -> np.ndarray:
        """Group ``g`` starts at class ``g**2``. Shapes within ``FLAT_CLASSES`` have one group."""
        num_groups = (
            1 if self.classes <= FLAT_CLASSES else math.isqrt(self.classes - 1) + 1
        )
        return np.append(np.arange(num_groups) ** 2, self.classes)

    @cached_property
    def groups(self) -> int:
        return len(self.group_starts) - 1

    @cached_property
    def output_starts(self) -> np.ndarray:
        """The offset of each class's token outputs, which follow the group and class outputs."""
        return self.groups + self.classes + self.class_starts

    @cached_property
    def routes(self) -> list[SoftmaxPath]:
        """One softmax path per flat class, and one per group of binary-tree classes."""
        paths, offsets = [], self.output_starts.tolist()
        for group, (first, last) in enumerate(pairwise(self.group_starts.tolist())):
            class_levels = [
                slice(0, self.groups),
                slice(self.groups + first, self.groups + last),
            ]
            if first >= FLAT_CLASSES:
                paths.append(SoftmaxPath(first, class_levels, [group], first))
            for class_id in range(first, min(last, FLAT_CLASSES)):
                token_levels = [
                    *class_levels,
                    slice(offsets[class_id], offsets[class_id + 1]),
                ]
                paths.append(
                    SoftmaxPath(
                        class_id,
                        token_levels,
                        [group, class_id - first],
                        self.growth * class_id**2,
                    )
                )
        return paths

    @property
    def layers(self) -> dict[str, tuple[int, ...]]:
        """The weight shape of each layer. The last column of ``outputs`` is the bias."""
        return {
            "embeddings": (self.vocabulary + 1, self.embedding),
            "mix": (2 * self.reach * self.embedding, self.hidden),
            "mix_bias": (self.hidden, 1),
            "outputs": (self.groups + self.classes + self.vocabulary, self.hidden + 1),
        }

    @property
    def parameters(self) -> int:
        return sum(map(math.prod, self.layers.values()))

    def classes_of(self, ids: np.ndarray) -> np.ndarray:
        return np.sqrt(ids // self.growth).astype(np.intp)

    def forks(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output rows and branch signs along each id's tree path, one column per id.

        Signs are -1 (left), 1 (right) or 0 (padding). Each class is a 1-indexed binary heap with
        its tokens as leaves, so the internal nodes fit in the class's own output rows.
        """
        classes = self.classes_of(ids)
        leaves = ids + self.class_starts[classes + 1] - 2 * self.class_starts[classes]
        nodes = leaves >> np.arange(int(leaves.max(initial=1)).bit_length())[:, None]
        signs = (2 * (nodes[:-1].astype(np.int8) & 1) - 1) * (nodes[1:] > 0)
        return self.output_starts[classes] + nodes[1:], signs


class LayerRows(NamedTuple):
    """The row indices of each layer included in a subnetwork, in ascending order."""

    embeddings: np.ndarray
    mix: np.ndarray
    mix_bias: np.ndarray
    outputs: np.ndarray


class WindowNetwork:
    """A network whose layers are views of one flat ``weights`` array, which tasks exchange.

    If ``rows`` is given, this is a subnetwork that stores only those rows but uses global token ids.
    """

    def __init__(
        self,
        shape: Shape,
        weights: np.ndarray | None = None,
        rows: LayerRows | None = None,
    ):
        self.shape, self.rows = shape, rows
        sizes = list(shape.layers.values())
        if rows:
            sizes = [(len(row_ids), width) for row_ids, (_, width) in zip(rows, sizes)]
        ends = np.cumsum([math.prod(size) for size in sizes])
        self.weights = np.zeros(ends[-1], np.float32) if weights is None else weights
        parts = np.split(self.weights, ends)
        self._layers = [part.reshape(size) for part, size in zip(parts, sizes)]
        self.embeddings, self.mix, self.mix_bias, self.outputs = self._layers

    @classmethod
    def from_counts(
        cls, shape: Shape, counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialise a network to predict the unigram distribution given by ``counts``."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.1, network.embeddings.shape)
        network.mix[:] = rng.normal(0, len(network.mix) ** -0.5, network.mix.shape)
        token_counts = counts + 1 / shape.vocabulary
        class_counts = np.add.reduceat(token_counts, shape.class_starts[:-1])
        group_counts = np.add.reduceat(class_counts, shape.group_starts[:-1])
        within_class = np.split(token_counts, shape.class_starts[1:-1])
        within_class[FLAT_CLASSES:] = map(
            _compute_branch_odds, within_class[FLAT_CLASSES:]
        )
        network.outputs[:, -1] = np.log(
            np.concatenate([group_counts, class_counts, *within_class])
        )
        return network

    @classmethod
    def filled(cls, shape: Shape, values: np.ndarray | np.floating) -> "WindowNetwork":
        """Create a network from a copy of ``values``, or with every weight set to a scalar."""
        network = cls(shape, _empty_aligned(shape.parameters, values.dtype))
        network.weights[:] = values
        return network

    def rows_for(self, contexts: np.ndarray, targets: np.ndarray) -> LayerRows:
        """Return the rows these examples need. All other rows have zero gradient."""
        shape = self.shape
        num_flat = min(self.shape.classes, FLAT_CLASSES)
        used = LayerRows(*(np.zeros(len(layer), bool) for layer in self._layers))
        used.embeddings[contexts] = used.mix[:] = used.mix_bias[:] = True
        used.outputs[: shape.output_starts[num_flat]] = True
        used.outputs[
            shape.forks(targets[targets >= shape.class_starts[num_flat]])[0]
        ] = True
        return LayerRows(*map(np.flatnonzero, used))

    def part(self, rows: LayerRows) -> "WindowNetwork":
        """Copy ``rows`` into a subnetwork, so a training step need not touch the whole vocabulary."""
        size = sum(
            len(row_ids) * layer.shape[1] for layer, row_ids in zip(self._layers, rows)
        )
        subnetwork = WindowNetwork(
            self.shape, _empty_aligned(size, self.weights.dtype), rows
        )
        for layer, row_ids, dest in zip(self._layers, rows, subnetwork._layers):
            layer.take(row_ids, axis=0, out=dest, mode="clip")
        return subnetwork

    def descend(
        self,
        part: "WindowNetwork",
        gradient: np.ndarray,
        squared_grads: "WindowNetwork",
        learning_rate: float,
    ) -> None:
        """Apply an AdaGrad update to the rows in ``part``, accumulating into ``squared_grads``."""
        grads = WindowNetwork(self.shape, gradient, part.rows)
        by_layer = zip(
            self._layers, squared_grads._layers, part.rows, part._layers, grads._layers
        )
        for layer, accumulator, *arrays in by_layer:
            for block in _pieces(
                len(arrays[0]), max(_WEIGHTS_PER_BLOCK // layer.shape[1], 1)
            ):
                rows, weights, grad = (array[block] for array in arrays)
                sum_squares = accumulator.take(rows, axis=0)
                sum_squares += grad * grad
                _put_rows(accumulator, rows, sum_squares)
                update = learning_rate * grad
                update /= np.sqrt(sum_squares, out=sum_squares)
                _put_rows(layer, rows, np.subtract(weights, update, out=update))

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its row of ``contexts``."""
        result = np.zeros(len(targets))
        get_table = lru_cache(1)(self._table)
        for examples, runs, uses_tree in _iter_example_blocks(self.shape, targets):
            context_rows = self._places("embeddings", contexts.take(examples, axis=0))
            _, hidden, _ = self._encode(context_rows)
            target_logits, inv_sums = np.empty(
                (2, len(runs[0][0].levels), len(examples)), hidden.dtype
            )
            for path, columns, target_indices in runs:
                table = get_table(path)
                logits, _, inv_sums[:, columns] = _compute_softmax_terms(
                    path, table, hidden[:, columns]
                )
                target_logits[:-1, columns], target_logits[-1, columns] = logits[
                    path.taken
                ], logits.take(target_indices)
            log_probs = (target_logits + np.log(inv_sums)).sum(axis=0)
            if uses_tree:
                _, _, signs, margins = self._forks(targets[examples], hidden.T.copy())
                losses = np.log(1 + np.exp(-np.abs(margins))) - np.minimum(margins, 0)
                log_probs -= (losses * np.abs(signs)).sum(axis=0)
            result[examples] = log_probs
        return result

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, laid out like ``weights``."""
        zeros = _empty_aligned(len(self.weights), self.weights.dtype)
        zeros.fill(0)
        grads = WindowNetwork(self.shape, zeros, self.rows)
        embedding_grads = _paired_column_views(grads.embeddings)
        output_grads = _paired_column_views(grads.outputs)
        all_context_rows = self._places("embeddings", contexts)
        mix_t = self.mix.T.copy()
        get_table = lru_cache(1)(self._table)
        for examples, runs, uses_tree in _iter_example_blocks(self.shape, targets):
            context_rows = all_context_rows.take(examples, axis=0)
            inputs, hidden, denominators = self._encode(context_rows)
            hidden_t = hidden.T.copy()
            hidden_grad = np.empty_like(denominators)
            for path, columns, target_indices in runs:
                table = get_table(path)
                logits, errors, inv_sums = _compute_softmax_terms(
                    path, table, hidden[:, columns]
                )
                errors *= path.adder.T.dot(inv_sums, out=logits)
                errors[path.taken] -= 1
                errors.ravel()[target_indices] -= 1
                table_grad = errors.dot(hidden_t[columns])
                for outputs, level in zip(path.outputs, path.levels):
                    grads.outputs[outputs] += table_grad[level]
                np.matmul(table[:, :-1].T, errors, out=hidden_grad[:, columns])
            if uses_tree:
                nodes, outputs, signs, margins = self._forks(
                    targets[examples], hidden_t
                )
                errors = signs * (np.tanh(margins / 2) - 1) / 2
                hidden_grad += (errors.T.copy()[:, None] @ outputs)[:, 0, :-1].T
                cast_errors = cache(errors.astype)
                for acc, values in zip(output_grads, _paired_column_views(hidden_t)):
                    np.add.at(
                        acc,
                        nodes.ravel(),
                        (cast_errors(acc.dtype) * values.copy()).ravel(),
                    )
            hidden_grad /= np.multiply(denominators, denominators, out=denominators)
            grads.mix_bias += hidden_grad.dot(hidden[-1:].T)
            for batch in _pieces(len(inputs), _matmul_batch_size(self.mix.size)):
                grads.mix += (hidden_grad[:, batch] @ inputs[batch]).T
                # These inputs are no longer needed, so reuse their buffer for the input gradient.
                np.matmul(hidden_grad[:, batch].T, mix_t, out=inputs[batch])
            context_grads = inputs.reshape(-1, self.shape.embedding)
            for acc, values in zip(
                embedding_grads, _paired_column_views(context_grads)
            ):
                np.add.at(acc, context_rows.ravel(), values)
        grads.weights /= len(targets)
        return grads.weights

    @cached_property
    def _lookups(self) -> dict[str, np.ndarray]:
        lookups = {
            layer: np.empty(size[0], np.intp)
            for layer, size in self.shape.layers.items()
        }
        for lookup, row_ids in zip(lookups.values(), self.rows):
            lookup[row_ids] = np.arange(len(row_ids))
        return lookups

    def _places(self, layer: str, rows: np.ndarray) -> np.ndarray:
        """Map row indices of the full network to local row indices."""
        return self._lookups[layer].take(rows) if self.rows else rows

    def _encode(self, context_rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the input embeddings, hidden activations and softsign denominators.

        Activations have one column per example, with a trailing 1 for the bias term.
        """
        inputs = self.embeddings.take(context_rows, axis=0).reshape(-1, len(self.mix))
        hidden = np.empty((self.shape.hidden + 1, len(inputs)), self.weights.dtype)
        activations = hidden[:-1]
        for batch in _pieces(len(inputs), _matmul_batch_size(self.mix.size)):
            np.matmul(self.mix.T, inputs[batch].T, out=activations[:, batch])
        activations += self.mix_bias
        denominators = np.abs(activations)
        denominators += 1
        activations /= denominators
        hidden[-1] = 1
        return inputs, hidden, denominators

    def _table(self, path: SoftmaxPath) -> np.ndarray:
        return np.concatenate([self.outputs[outputs] for outputs in path.outputs])

    def _forks(
        self, targets: np.ndarray, hidden_t: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the targets' tree nodes, node weights, branch signs and branch log-odds."""
        nodes, signs = self.shape.forks(targets)
        nodes = self._places("outputs", nodes)
        signs = signs.astype(hidden_t.dtype)
        outputs = self.outputs.take(nodes.T, axis=0)
        return (
            nodes,
            outputs,
            signs,
            signs * (outputs @ hidden_t[:, :, None])[:, :, 0].T,
        )


def _iter_example_blocks(
    shape: Shape, targets: np.ndarray
) -> Iterator[tuple[np.ndarray, list[tuple], bool]]:
    """Yield ``(example indices, runs, uses_tree)`` for blocks sized to fit the CPU cache.

    A run holds a softmax path, the block columns that use it, and the flat index of each column's
    target logit at the last level.
    """
    classes = shape.classes_of(targets)
    order = np.argsort(classes.astype(np.uint16), kind="stable")
    classes = classes[order]
    num_flat = int(np.searchsorted(classes, FLAT_CLASSES))
    last_labels = np.concatenate([targets[order[:num_flat]], classes[num_flat:]])
    path_starts = np.searchsorted(
        classes, [path.first_class for path in shape.routes]
    ).tolist()
    block_bounds = [
        *range(0, num_flat, _ROWS_AT_ONCE),
        *range(num_flat, len(order), _ROWS_AT_ONCE),
        len(order),
    ]
    run_starts, paths = [], []
    for path, start, end in zip(
        shape.routes, path_starts, [*path_starts[1:], len(order)]
    ):
        max_width = _matmul_batch_size(path.size * (shape.hidden + 1))
        while start < end:
            run_starts.append(start)
            paths.append(path)
            start = min(
                start + max_width, block_bounds[bisect_right(block_bounds, start)]
            )
    widths = np.diff([*run_starts, len(order)])
    offsets = (widths * [path.offset for path in paths] - run_starts).astype(np.intp)
    target_indices = (
        offsets.repeat(widths)
        + last_labels * widths.repeat(widths)
        + np.arange(len(order))
    )
    spans = list(zip(paths, run_starts, [*run_starts[1:], len(order)]))
    for first, last in pairwise(block_bounds):
        runs = [
            (path, slice(start - first, end - first), target_indices[start:end])
            for path, start, end in spans[
                bisect_left(run_starts, first) : bisect_left(run_starts, last)
            ]
        ]
        yield order[first:last], runs, first >= num_flat


def _matmul_batch_size(weights: int) -> int:
    """Return the examples per matmul for the given number of weights, as a multiple of 16."""
    return max(_TERMS_AT_ONCE // weights // 16, 1) * 16


def _pieces(count: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, count, size)]


def _compute_softmax_terms(
    path: SoftmaxPath, table: np.ndarray, hidden: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return logits, exponentials and per-level inverse sums, max-shifted if needed for stability."""
    logits = table @ hidden
    with np.errstate(all="ignore"):
        sums = path.adder.dot(exp_logits := np.exp(logits))
        # If a sum overflowed or underflowed, its product with its reciprocal is not finite.
        in_range = math.isfinite(np.vdot(sums, inv_sums := 1 / sums))
    if not in_range:
        for level in path.levels:
            logits[level] -= logits[level].max(axis=0)
        inv_sums = 1 / path.adder.dot(exp_logits := np.exp(logits))
    return logits, exp_logits, inv_sums


def _empty_aligned(size: int, kind: np.dtype) -> np.ndarray:
    """Allocate an uninitialised, aligned array so its rows span as few cache lines as possible."""
    buffer = np.empty(size + _CACHE_LINE_BYTES, kind)
    return buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize :][:size]


def _put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    row_dtype = f"V{matrix[0].nbytes}"
    matrix.view(row_dtype).put(rows, values.view(row_dtype))


def _paired_column_views(matrix: np.ndarray) -> list[np.ndarray]:
    """View each pair of columns as one complex column, which halves the cost of scatter-adds."""
    even_width = matrix.shape[1] // 2 * 2
    return [
        *matrix[:, :even_width].view(np.result_type(matrix, np.complex64)).T,
        *matrix[:, even_width:].T,
    ]


def _compute_branch_odds(counts: np.ndarray) -> np.ndarray:
    """Return the ratio of right to left subtree counts for each node of the heap over ``counts``."""
    sums = [1.0] * len(counts) + counts.tolist()
    for node in range(len(counts) - 1, 1, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return np.divide(sums[1::2], sums[::2])
