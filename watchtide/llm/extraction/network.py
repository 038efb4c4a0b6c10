"""A bidirectional LSTM in NumPy that gives every element of a sequence a score.

Sequences are packed, not padded: step t holds those longer than t. Both directions run together as
the first axis of every array.
"""

from typing import NamedTuple

import numpy as np

from watchtide.llm import arrays

Weights = dict[str, np.ndarray]


class Example(NamedTuple):
    """A vector and a label, 0 or 1, for each element of one sequence."""

    vectors: np.ndarray
    labels: np.ndarray


class _ForwardPass(NamedTuple):
    """The ``scores`` of a forward pass, and what the backward pass needs of it."""

    scores: np.ndarray
    joined: np.ndarray
    order: np.ndarray
    steps: list[tuple]


def init_weights(
    inputs: int, random: np.random.Generator, embedding: int = 24, hidden: int = 16
) -> Weights:
    def drawn(*shape: int) -> np.ndarray:
        return random.normal(0, 0.1, shape).astype(np.float32)

    gate_bias = np.zeros((2, 1, 4 * hidden), np.float32)
    gate_bias[..., hidden : 2 * hidden] = 1
    return {
        "embed": drawn(inputs, embedding),
        "embed_bias": drawn(embedding),
        "read": drawn(2, embedding, 4 * hidden),
        "recur": drawn(2, hidden, 4 * hidden),
        "gate_bias": gate_bias,
        "score": drawn(embedding + 2 * hidden),
        "score_bias": drawn(1),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The elements in the order in which each direction visits them, and where each step begins."""
    longest_first = np.argsort(-lengths, kind="stable")
    active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    sequences = longest_first[arrays.concat_ranges(0, active)]
    times = arrays.counts_to_parent_indices(active)
    offsets = arrays.counts_to_offsets(lengths)
    return np.stack(
        [offsets[sequences] + times, offsets[sequences + 1] - 1 - times]
    ), arrays.counts_to_offsets(active)


def _forward(
    weights: Weights, vectors: np.ndarray, lengths: np.ndarray, remember: bool
) -> _ForwardPass:
    size = weights["recur"].shape[1]
    order, bounds = _pack_sequences(lengths)
    embedded = np.tanh(vectors @ weights["embed"] + weights["embed_bias"])
    read = embedded[order] @ weights["read"] + weights["gate_bias"]
    states = np.empty((2, len(vectors), size), embedded.dtype)
    state = cell = np.zeros((2, len(lengths), size), embedded.dtype)
    steps = []
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        old_state = state[:, : end - start]
        old_cell = cell[:, : end - start]
        raw = read[:, start:end] + old_state @ weights["recur"]
        gates = _sigmoid(raw[..., : 3 * size])
        proposal = np.tanh(raw[..., 3 * size :])
        cell = gates[..., :size] * proposal + gates[..., size : 2 * size] * old_cell
        squashed = np.tanh(cell)
        states[:, start:end] = state = gates[..., 2 * size :] * squashed
        if remember:
            steps.append((start, end, old_state, old_cell, gates, proposal, squashed))
    joined = np.hstack(
        [embedded, *(seen[np.argsort(visits)] for seen, visits in zip(states, order))]
    )
    return _ForwardPass(
        joined @ weights["score"] + weights["score_bias"], joined, order, steps
    )


def scores(weights: Weights, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The log odds of each element of the concatenated sequences."""
    return _forward(weights, vectors, lengths, remember=False).scores


def compute_gradients(
    weights: Weights, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Of the mean cross entropy, by backpropagation through time."""
    size = weights["recur"].shape[1]
    width = len(weights["embed_bias"])
    run = _forward(weights, vectors, lengths, remember=True)
    d_scores = (_sigmoid(run.scores) - labels) / len(labels)
    d_embedded, *d_directions = np.split(
        np.outer(d_scores, weights["score"]), [width, width + size], axis=1
    )
    d_states = np.stack(
        [d_seen[visits] for d_seen, visits in zip(d_directions, run.order)]
    )

    d_raw = np.empty((2, len(labels), 4 * size), d_states.dtype)
    d_state, d_cell = np.zeros((2, 2, len(lengths), size), d_states.dtype)
    for start, end, _, old_cell, gates, proposal, squashed in reversed(run.steps):
        now = d_states[:, start:end] + d_state[:, : end - start]
        inner = (
            now * gates[..., 2 * size :] * (1 - squashed**2) + d_cell[:, : end - start]
        )
        d_gates = np.concatenate(
            [inner * proposal, inner * old_cell, now * squashed], axis=2
        )
        d_raw[:, start:end, : 3 * size] = d_gates * gates * (1 - gates)
        d_raw[:, start:end, 3 * size :] = inner * gates[..., :size] * (1 - proposal**2)
        d_state[:, : end - start] = d_raw[:, start:end] @ weights["recur"].mT
        d_cell[:, : end - start] = inner * gates[..., size : 2 * size]

    embedded = run.joined[:, :width]
    for visits, d_read in zip(run.order, d_raw @ weights["read"].mT):
        d_embedded[visits] += d_read
    d_embedded *= 1 - embedded**2
    return {
        "embed": vectors.T @ d_embedded,
        "embed_bias": d_embedded.sum(axis=0),
        "read": embedded[run.order].mT @ d_raw,
        "recur": np.concatenate([step[2] for step in run.steps], axis=1).mT @ d_raw,
        "gate_bias": d_raw.sum(axis=1, keepdims=True),
        "score": d_scores @ run.joined,
        "score_bias": d_scores.sum(keepdims=True),
    }


def train(
    examples: list[Example],
    steps: int = 400,
    batch: int = 32,
    rate: float = 0.02,
    seed: int = 0,
) -> Weights:
    """Adam with weight decay and a falling rate. A batch holds sequences of similar length."""
    random = np.random.default_rng(seed)
    weights = init_weights(examples[0].vectors.shape[1], random)
    means, squares = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    lengths = np.array([len(example.labels) for example in examples])
    waiting = []
    for step in range(1, steps + 1):
        if not waiting:
            order = np.argsort(lengths * random.uniform(0.5, 2, len(lengths)))
            waiting = [
                order[start : start + batch]
                for start in random.permutation(range(0, len(order), batch))
            ]
        chosen = waiting.pop()
        vectors, labels = map(
            np.concatenate, zip(*(examples[number] for number in chosen))
        )
        pace = rate * (1 - step / (steps + 1))
        for name, gradient in compute_gradients(
            weights, vectors, lengths[chosen], labels
        ).items():
            means[name] += 0.1 * (gradient - means[name])
            squares[name] += 0.01 * (gradient**2 - squares[name])
            direction = (
                means[name]
                / (1 - 0.9**step)
                / (np.sqrt(squares[name] / (1 - 0.99**step)) + 1e-6)
            )
            weights[name] -= pace * (direction + 0.01 * weights[name])
    return weights
