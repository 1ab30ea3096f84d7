"""A bidirectional LSTM that labels the leaf blocks of a page, based on Leonhardt et al. (2020).

A block's input combines the sum of its hashed tag-path mark embeddings, the mean of its hashed word
embeddings, and embeddings for its length and link density. One LSTM processes a page's blocks
forwards and another backwards, so every label depends on the whole page.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from orbitmart.llm.arrays import lengths_to_bounds, segment_ids, run_bounds
from orbitmart.llm.html_blocks import Block
from orbitmart.llm.words import split_words

_MARK_BUCKETS = 8192
_WORD_BUCKETS = 2048
_LENGTH_BUCKETS = 9
_LINK_BUCKETS = 5
_INPUT, _HIDDEN = 24, 24
_DIRECTIONS = ("forward", "backward")

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Features:
    """Sparse block features for a batch of pages, ordered by block."""

    columns: np.ndarray
    values: np.ndarray
    block_bounds: np.ndarray
    page_bounds: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]]) -> "Features":
        blocks = [block for page in pages for block in page]
        words = split_words([block.text for block in blocks])
        marks = [mark for block in blocks for mark in (*block.marks, block.route)]
        buckets = {
            mark: zlib.crc32(mark.encode()) % _MARK_BUCKETS for mark in set(marks)
        }
        lengths = np.minimum(np.log2(words.counts + 1), _LENGTH_BUCKETS - 1)
        links = np.ceil(
            np.array([block.link_share for block in blocks]) * (_LINK_BUCKETS - 1)
        )
        block_ids = np.arange(len(blocks))
        word_block_ids = segment_ids(words.counts)
        n_marks = np.array([len(block.marks) + 1 for block in blocks], np.int64)

        groups = [
            words.hashes % _WORD_BUCKETS,
            [buckets[mark] for mark in marks],
            lengths,
            links,
        ]
        offsets = lengths_to_bounds([_WORD_BUCKETS, _MARK_BUCKETS, _LENGTH_BUCKETS])
        columns = np.concatenate(
            [
                np.array(group, np.int64) + offset
                for group, offset in zip(groups, offsets)
            ]
        )
        row_ids = np.concatenate(
            [word_block_ids, segment_ids(n_marks), block_ids, block_ids]
        )
        values = np.ones(len(columns), np.float32)
        values[: len(word_block_ids)] = 1 / (words.counts[word_block_ids] + 2)
        order = np.argsort(row_ids, kind="stable")
        page_bounds = lengths_to_bounds([len(page) for page in pages])
        return cls(
            columns[order],
            values[order],
            lengths_to_bounds(np.bincount(row_ids)),
            page_bounds,
        )

    def steps(self, direction: str) -> list[np.ndarray]:
        """Return block indices per time step, longest page first so active pages form a prefix."""
        lengths = np.diff(self.page_bounds)
        order = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        if direction == "forward":
            return [
                self.page_bounds[order[:size]] + step
                for step, size in enumerate(batch_sizes)
            ]
        last_blocks = self.page_bounds[order + 1] - 1
        return [last_blocks[:size] - step for step, size in enumerate(batch_sizes)]


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize weights. Embeddings start at zero, so unseen marks and words have no effect."""
    n_features = _WORD_BUCKETS + _MARK_BUCKETS + _LENGTH_BUCKETS + _LINK_BUCKETS
    weights = {
        "inputs": np.zeros((n_features, _INPUT)),
        "output": rng.normal(0, 0.3, _INPUT + 2 * _HIDDEN),
    }
    for direction in _DIRECTIONS:
        weights[direction] = rng.normal(0, 0.15, (_INPUT + _HIDDEN, 4 * _HIDDEN))
        weights[f"{direction} bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], _HIDDEN)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_logits(weights: Weights, features: Features) -> np.ndarray:
    """Compute the log odds that each block is part of the article."""
    return _compute_states(weights, features, tapes=None) @ weights["output"]


def compute_gradients(
    weights: Weights, features: Features, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
    tapes: dict[str, list] = {direction: [] for direction in _DIRECTIONS}
    states = _compute_states(weights, features, tapes)
    d_logits = (_sigmoid(states @ weights["output"]) - labels) / len(labels)
    grads = {"output": d_logits @ states}
    d_inputs, *d_outputs = np.split(
        np.outer(d_logits, weights["output"]), [_INPUT, _INPUT + _HIDDEN], axis=1
    )
    for direction, d_output in zip(_DIRECTIONS, d_outputs):
        lstm_inputs = np.zeros((len(labels), _INPUT + _HIDDEN), states.dtype)
        d_preacts = np.zeros((len(labels), 4 * _HIDDEN), states.dtype)
        d_hidden_next, d_cell_next = np.zeros(
            (2, len(features.page_bounds), _HIDDEN), states.dtype
        )
        for rows, lstm_inputs[rows], gates, candidate, prev_cell, tanh_cell in reversed(
            tapes[direction]
        ):
            input_gate = gates[:, :_HIDDEN]
            forget_gate = gates[:, _HIDDEN:-_HIDDEN]
            output_gate = gates[:, -_HIDDEN:]
            d_hidden = d_output[rows] + d_hidden_next[: len(rows)]
            d_cell = (
                d_hidden * output_gate * (1 - tanh_cell**2) + d_cell_next[: len(rows)]
            )
            d_gates = np.concatenate(
                [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell], axis=1
            )
            d_preacts[rows] = d_step = np.concatenate(
                [
                    d_gates * gates * (1 - gates),
                    d_cell * input_gate * (1 - candidate**2),
                ],
                axis=1,
            )
            d_hidden_next[: len(rows)] = d_step @ weights[direction][_INPUT:].T
            d_cell_next[: len(rows)] = d_cell * forget_gate
        grads[direction], grads[f"{direction} bias"] = (
            lstm_inputs.T @ d_preacts,
            d_preacts.sum(axis=0),
        )
        d_inputs = d_inputs + d_preacts @ weights[direction][:_INPUT].T

    d_pooled = d_inputs * (1 - states[:, :_INPUT] ** 2)
    order = np.argsort(features.columns.astype(np.uint16), kind="stable")
    d_embeddings = (
        d_pooled[segment_ids(np.diff(features.block_bounds))[order]]
        * features.values[order, None]
    )
    run_starts = run_bounds(features.columns[order])[:-1]
    grads["inputs"] = np.zeros_like(weights["inputs"])
    grads["inputs"][features.columns[order[run_starts]]] = np.add.reduceat(
        d_embeddings, run_starts
    )
    return grads


def fit(
    examples: Sequence[tuple[Sequence[Block], Sequence[bool]]],
    epochs: int = 3,
    batch_size: int = 16,
    learning_rate: float = 0.03,
) -> Weights:
    """Train deterministically on pages of labelled blocks with Adam and learning rate decay."""
    rng = np.random.default_rng(0)
    weights, batches = init_weights(rng), []
    shuffled = [examples[i] for i in rng.permutation(len(examples))]
    for start in range(0, len(shuffled), batch_size):
        pages, labels = zip(*shuffled[start : start + batch_size])
        batches.append((Features.of(pages), np.concatenate(labels).astype(np.float32)))

    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step, batch in enumerate(batches * epochs, start=1):
        step_size = learning_rate * (1 - (step - 1) / (len(batches) * epochs))
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, gradient in compute_gradients(weights, *batch).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-5)
            )
    return weights


def _compute_states(
    weights: Weights, features: Features, tapes: dict[str, list] | None
) -> np.ndarray:
    """Return each block's input concatenated with its forward and backward hidden states."""
    embeddings = weights["inputs"].take(features.columns, axis=0)
    embeddings *= features.values[:, None]
    inputs = np.tanh(np.add.reduceat(embeddings, features.block_bounds[:-1]))
    states = [inputs]
    for direction in _DIRECTIONS:
        states.append(np.zeros((len(inputs), _HIDDEN), inputs.dtype))
        hidden = cell = np.zeros((len(features.page_bounds), _HIDDEN), inputs.dtype)
        for rows in features.steps(direction):
            lstm_inputs = np.concatenate([inputs[rows], hidden[: len(rows)]], axis=1)
            preacts = lstm_inputs @ weights[direction] + weights[f"{direction} bias"]
            gates = _sigmoid(preacts[:, :-_HIDDEN])
            candidate = np.tanh(preacts[:, -_HIDDEN:])
            prev_cell = cell[: len(rows)]
            cell = (
                gates[:, :_HIDDEN] * candidate + gates[:, _HIDDEN:-_HIDDEN] * prev_cell
            )
            tanh_cell = np.tanh(cell)
            states[-1][rows] = hidden = gates[:, -_HIDDEN:] * tanh_cell
            if tapes:
                tapes[direction].append(
                    (rows, lstm_inputs, gates, candidate, prev_cell, tanh_cell)
                )
    return np.concatenate(states, axis=1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
