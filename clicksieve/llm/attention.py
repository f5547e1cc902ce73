"""A small causal self-attention network over subword tokens, with backpropagation, in NumPy.

One layer with one head: each position attends to itself and earlier positions, with a learned
relative position bias. With a single head, the key and value projections fold into the query and
hidden weights, so they are not stored separately. The output is a three-level hierarchical softmax.
Only the nodes on the path to the target token are evaluated, which takes 32 logits instead of 1024.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Output weight name and branching factor for each level of the hierarchical softmax.
LEVELS = {"trunk": 8, "branch": 8, "twig": 16}
NUM_SYMBOLS = math.prod(LEVELS.values())

Weights = dict[str, np.ndarray]

# Logits are computed in base 2, since exp2 costs half as much as exp.
_BITS_PER_NAT = math.log2(math.e)

# Logits are clipped to this magnitude so that softmax can skip the usual max subtraction.
_LOGIT_LIMIT = 40 * _BITS_PER_NAT

# Adam's decay rates (beta1, beta2) and the epsilon that prevents division by zero.
_MOMENTUM = 0.9
_SQUARE_MOMENTUM = 0.99
_GUARD = 1e-6

# Mappings between logits and levels, and the three logit indices on each token's path.
_LEVEL_SIZES = tuple(LEVELS.values())
_LEVEL_STARTS = np.cumsum(_LEVEL_SIZES) - _LEVEL_SIZES
_LEVEL_COLUMNS = [
    slice(lo, lo + size) for lo, size in zip(_LEVEL_STARTS.tolist(), _LEVEL_SIZES)
]
_NODE_TO_LEVEL = np.repeat(np.eye(len(LEVELS), dtype=np.float32), _LEVEL_SIZES, axis=0)
_LEVEL_TO_NODE = _NODE_TO_LEVEL.T.copy()
_PATHS = (np.array(list(np.ndindex(_LEVEL_SIZES))) + _LEVEL_STARTS).T.copy()

_NUM_LEAF_GROUPS = NUM_SYMBOLS // LEVELS["twig"]
_LEAF_GROUP_ENDS = np.arange(1, _NUM_LEAF_GROUPS + 1, dtype=np.uint16) * LEVELS["twig"]

_CACHE_LINE = 64


@dataclass(frozen=True)
class ModelShape:
    """Network dimensions. The embedding width must be even."""

    context: int = 32
    width: int = 16
    hidden: int = 16


class WindowBatch(NamedTuple):
    """A batch of token windows, each with one extra token as the last target, and a loss mask."""

    symbols: np.ndarray
    counted: np.ndarray


def init_weights(shape: ModelShape, unigram_probs: np.ndarray, seed: int) -> Weights:
    """Initialise random weights so that the untrained model predicts the unigram distribution."""
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 0.5, (NUM_SYMBOLS, shape.width)),
        "query": rng.normal(0, 0.1 / shape.width, (shape.width, shape.width)),
        "distance": -np.abs(np.arange(shape.context) - 1.0).clip(max=4),
        "own": rng.normal(0, shape.width**-0.5, (shape.width, shape.hidden)),
        "attended": rng.normal(0, shape.width**-0.5, (shape.width, shape.hidden)),
    }
    probs = np.maximum(unigram_probs, 1e-12)
    for depth, name in enumerate(LEVELS, 1):
        subtree_probs = probs.reshape(*_LEVEL_SIZES[:depth], -1).sum(axis=-1)
        weights[name] = np.zeros(
            (*subtree_probs.shape[:-1], shape.hidden, LEVELS[name])
        )
        # The last hidden unit is always 1, so its weights are the biases.
        weights[name][..., -1, :] = np.log(
            subtree_probs / subtree_probs.sum(axis=-1, keepdims=True)
        )
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _empty_aligned(*shape: int) -> np.ndarray:
    """Allocate an uninitialised, cache-line-aligned array so that no vector straddles two lines."""
    buffer = np.empty(4 * math.prod(shape) + _CACHE_LINE, np.uint8)
    return np.ndarray(shape, np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE)


def _copy_aligned(values: np.ndarray) -> np.ndarray:
    copy = _empty_aligned(*values.shape)
    copy[...] = values
    return copy


def _matmul_aligned(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.matmul(left, right, _empty_aligned(*left.shape[:-1], right.shape[-1]))


def _gather(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    # Use "clip" because take buffers its output in the default mode.
    return table.take(rows, 0, _empty_aligned(*rows.shape, table.shape[1]), "clip")


def _exponentiate(logits: np.ndarray, is_bounded: bool) -> np.ndarray:
    if not is_bounded:
        logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    return np.exp2(logits, out=logits)


def _rows(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis with a matmul, several times faster than ``sum`` on a short axis."""
    return _rows(values) @ np.ones(values.shape[-1], values.dtype)


def _max_row_norm(values: np.ndarray) -> float:
    return math.sqrt(_row_sums(np.square(values)).max())


def _sums_by_symbol(token_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    # View the rows as complex numbers to scatter-add two columns at once.
    pairs = rows.view(np.complex64)
    sums = np.zeros(NUM_SYMBOLS * pairs.shape[1], np.complex64)
    indices = np.arange(len(sums)).reshape(NUM_SYMBOLS, -1).take(token_ids, axis=0)
    np.add.at(sums, indices.ravel(), pairs.ravel())
    return sums.view(np.float32).reshape(NUM_SYMBOLS, -1)


def _split_by_level(values: np.ndarray) -> list[np.ndarray]:
    return [values[..., columns] for columns in _LEVEL_COLUMNS]


def _pack_leaf_group_weights(
    levels: list[np.ndarray], output: np.ndarray
) -> np.ndarray:
    """Concatenate the output weights of the three nodes on each leaf group's path."""
    root, branch, leaf = _split_by_level(
        output.reshape(*_LEVEL_SIZES[:2], *output.shape[1:], copy=False)
    )
    root[:], branch[:], leaf[:] = levels[0], levels[1][:, None], levels[2]
    return output


class Tables:
    """Arrays precomputed from the weights, reusable across passes with the same weights."""

    def __init__(self, weights: Weights):
        self.embedding = _copy_aligned(weights["embedding"])
        self.queries = _matmul_aligned(self.embedding, weights["query"] * _BITS_PER_NAT)
        self.own = _copy_aligned(weights["own"])
        self.attended = _copy_aligned(weights["attended"])
        levels = [weights[name] * _BITS_PER_NAT for name in LEVELS]
        ones = np.ones(self.own.shape[1], np.float32)
        self.output = _pack_leaf_group_weights(
            levels, _empty_aligned(_NUM_LEAF_GROUPS, len(ones), sum(_LEVEL_SIZES))
        )
        # Hidden activations are bounded by 1, so typical weights need no clipping for any input.
        max_score = _max_row_norm(self.queries) * _max_row_norm(self.embedding)
        self.bounds_scores = max_score < _LOGIT_LIMIT
        self.bounds_logits = all(
            (ones @ np.abs(level)).max() < _LOGIT_LIMIT for level in levels
        )


class ForwardPass:
    """A forward pass over one batch that caches activations for the backward pass.

    ``positions`` maps each log-probability in ``log_chances`` to an index in the flattened windows.
    """

    def __init__(
        self, weights: Weights, batch: WindowBatch, tables: Tables | None = None
    ):
        self._weights = weights
        self._tables = tables or Tables(weights)
        self._inputs = batch.symbols[:, :-1].astype(np.intp)
        # Skip the outputs for leading positions that are context-only in every window.
        self._first = int(batch.counted.any(axis=0).argmax())
        targets = batch.symbols[:, self._first + 1 :]
        self._sort(self._attend(), targets, batch.counted[:, self._first :])
        self._predict()

    def _attend(self) -> np.ndarray:
        tables = self._tables
        positions = np.arange(self._inputs.shape[1])
        distances = positions[self._first :, None] - positions
        self._distances = np.abs(distances)
        bias = np.exp(self._weights["distance"]).take(self._distances) * (
            distances >= 0
        )
        self._context = _gather(tables.embedding, self._inputs)
        self._own = self._context[:, self._first :]
        # Matmul on a transposed view is slow enough that copying first is faster.
        self._keys = _copy_aligned(self._context.mT)
        self._queries = _gather(tables.queries, self._inputs[:, self._first :])
        self._attention = _exponentiate(
            _matmul_aligned(self._queries, self._keys), tables.bounds_scores
        )
        self._attention *= bias
        self._scale = (1 / _row_sums(self._attention)).reshape(len(self._own), -1, 1)
        self._attended = _matmul_aligned(self._attention, self._context)
        self._attended *= self._scale
        hidden = _matmul_aligned(self._attended, tables.attended)
        hidden += _matmul_aligned(self._own, tables.own)
        np.tanh(hidden, out=hidden)
        hidden[..., -1] = 1
        return hidden

    def _sort(
        self, hidden: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> None:
        """Sort positions by their target's leaf group so that each group needs only one matmul."""
        loss_indices = loss_mask.ravel().nonzero()[0]
        targets = targets.ravel()
        leaf_groups = (targets.take(loss_indices) // LEVELS["twig"]).astype(np.uint8)
        self._order = loss_indices.take(leaf_groups.argsort(stable=True))
        self._successors = targets.take(self._order)
        self._sorted = _gather(_rows(hidden), self._order)
        # Targets are unsorted within a leaf group, but binary search still finds the group's end.
        ends = self._successors.searchsorted(_LEAF_GROUP_ENDS).tolist()
        self._groups = list(map(slice, [0, *ends], ends))

    def _predict(self) -> None:
        logits = _empty_aligned(len(self._order), sum(_LEVEL_SIZES))
        self._hidden_groups = [self._sorted[group] for group in self._groups]
        self._logit_groups = [logits[group] for group in self._groups]
        for hidden, weight, out in zip(
            self._hidden_groups, self._tables.output, self._logit_groups
        ):
            hidden.dot(weight, out)
        self._odds = _exponentiate(logits, self._tables.bounds_logits)
        self._totals = self._odds @ _NODE_TO_LEVEL
        self._right = _PATHS.take(self._successors, axis=1)
        self._right += np.arange(0, logits.size, logits.shape[1])

    @property
    def positions(self) -> np.ndarray:
        """The positions selected by the loss mask, in the order of ``log_chances``."""
        return self._order + (self._order // self._own.shape[1] + 1) * self._first

    @property
    def log_chances(self) -> np.ndarray:
        """The natural log-probability of each target token selected by the loss mask."""
        probs = np.empty_like(self._totals)
        for target_indices, totals, level_probs in zip(
            self._right, self._totals.T, probs.T
        ):
            np.divide(self._odds.take(target_indices), totals, out=level_probs)
        return _row_sums(np.log(probs, out=probs))

    def gradients(self) -> Weights:
        """Return gradients of the summed negative log-likelihood. This invalidates the pass."""
        d_hidden, d_levels = self._back_through_output()
        return self._back_through_attention(d_hidden) | d_levels

    def _back_through_output(self) -> tuple[np.ndarray, Weights]:
        d_logits = self._odds
        d_logits *= _matmul_aligned(1 / self._totals, _LEVEL_TO_NODE)
        np.subtract.at(d_logits.ravel(), self._right.ravel(), np.float32(1))
        d_output = _empty_aligned(*self._tables.output.shape)
        weights_t = _empty_aligned(*d_output.mT.shape)
        _pack_leaf_group_weights(
            [self._weights[name].mT.copy().mT for name in LEVELS], weights_t.mT
        )
        # An extra row of zeros provides the gradient for all positions excluded from the loss.
        d_sorted = _empty_aligned(len(self._order) + 1, self._sorted.shape[1])
        d_sorted[-1] = 0
        groups = zip(
            self._groups, self._hidden_groups, self._logit_groups, weights_t, d_output
        )
        for group, hidden, d_group_logits, weight_t, d_weight in groups:
            hidden.T.dot(d_group_logits, d_weight)
            d_group_logits.dot(weight_t, d_sorted[group])
        squares = np.square(self._sorted, out=self._sorted)
        d_sorted[:-1] *= np.subtract(1, squares, out=squares)
        inverse_order = np.full(self._own.shape[:-1], len(self._order))
        inverse_order.ravel()[self._order] = np.arange(len(self._order))
        d_leaf_groups = d_output.reshape(*_LEVEL_SIZES[:2], *d_output.shape[1:])
        d_branches = d_leaf_groups.sum(axis=1)
        grads = (d_branches.sum(axis=0), d_branches, d_leaf_groups)
        d_levels = {
            name: grad[..., cols]
            for name, grad, cols in zip(LEVELS, grads, _LEVEL_COLUMNS)
        }
        return _gather(d_sorted, inverse_order), d_levels

    def _back_through_attention(self, d_hidden: np.ndarray) -> Weights:
        """Backpropagate through attention, consuming each array while it is in the CPU cache."""
        weights_t = {
            name: _copy_aligned(self._weights[name].T)
            for name in ("query", "own", "attended")
        }
        d_input_weights = _matmul_aligned(self._own.mT, d_hidden).sum(axis=0)
        d_input = _matmul_aligned(d_hidden, weights_t["own"])
        d_attended_weights = _matmul_aligned(self._attended.mT, d_hidden).sum(axis=0)
        d_weighted_sum = _matmul_aligned(d_hidden, weights_t["attended"])
        d_weighted_sum *= self._scale
        self._attended *= d_weighted_sum
        means = _row_sums(self._attended).reshape(self._scale.shape)
        d_scores = _matmul_aligned(d_weighted_sum, self._keys)
        d_scores -= means
        d_scores *= self._attention
        d_values = self._keys.reshape(self._context.shape)
        np.matmul(self._attention.mT, d_weighted_sum, out=d_values)
        d_distance = np.bincount(self._distances.ravel(), d_scores.sum(axis=0).ravel())
        d_context = _matmul_aligned(d_scores.mT, self._queries)
        d_context *= 1 / _BITS_PER_NAT
        d_queries = np.matmul(d_scores, self._context, out=self._queries)
        d_query_weights = _matmul_aligned(self._own.mT, d_queries).sum(axis=0)
        d_input += np.matmul(d_queries, weights_t["query"], out=d_weighted_sum)
        d_context[:, self._first :] += d_input
        d_context += d_values
        return {
            "embedding": _sums_by_symbol(self._inputs.ravel(), _rows(d_context)),
            "query": d_query_weights,
            "distance": d_distance,
            "own": d_input_weights,
            "attended": d_attended_weights,
        }


def flatten(weights: Weights) -> np.ndarray:
    """Concatenate all weights into one flat vector."""
    return np.concatenate(
        [values.ravel() for values in weights.values()], dtype=np.float32
    )


def unflatten(vector: np.ndarray, template: Weights) -> Weights:
    """Split a flat vector into views with the names and shapes of ``template``."""
    parts = np.split(
        vector, np.cumsum([values.size for values in template.values()])[:-1]
    )
    return {
        name: part.reshape(template[name].shape) for name, part in zip(template, parts)
    }


def run_adam_steps(
    initial_weights: Weights, batches: Iterable[WindowBatch], lr: float
) -> tuple[np.ndarray, int]:
    """Take one Adam step per batch and return the flat weights and the training token count."""
    vector, num_tokens = flatten(initial_weights), 0
    weights = unflatten(vector, initial_weights)
    first_moment = np.zeros_like(vector)
    second_moment = np.zeros_like(vector)
    for step, batch in enumerate(batches, 1):
        # Epsilon also keeps the moments of unused weights from decaying into slow subnormals.
        gradient = flatten(ForwardPass(weights, batch).gradients()) + _GUARD**2
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_MOMENTUM) * (gradient * gradient - second_moment)
        bias_correction = (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        vector -= (
            lr * bias_correction * first_moment / (np.sqrt(second_moment) + _GUARD)
        )
        num_tokens += int(np.count_nonzero(batch.counted))
    return vector, num_tokens
