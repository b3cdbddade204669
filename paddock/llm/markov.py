"""A hidden Markov model over classes of symbols, in NumPy.

Sequences lie end to end in one array of class numbers. They are walked side by
side, longest first, so every step is one operation on all that still run.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Training cuts sequences into parts of this many symbols, and takes so many parts at once.
PART, PARTS = 256, 2000


class Model(NamedTuple):
    start: np.ndarray  # by state
    step: np.ndarray  # from state, to state
    emit: np.ndarray  # class, state


def first_model(states: int, shares: np.ndarray, seed: int = 3) -> Model:
    """States that differ at random around the classes' shares, and rarely change."""
    emit = shares[:, None] * np.random.default_rng(seed).uniform(0.5, 1.5, (len(shares), states))
    step = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    return Model(np.full(states, 1 / states), step, emit / emit.sum(0))


def log10_likelihood(model: Model, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each sequence [first[i], first[i+1]), by the scaled forward recursion."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, total = first[:-1][order], np.zeros(len(length))
    running = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
    ahead = np.tile(model.start, (len(length), 1))
    for t, n in enumerate(running):
        ahead = (ahead[:n] @ model.step if t else ahead[:n]) * model.emit[classes[begin[:n] + t]]
        scale = ahead.sum(1)
        ahead /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(length))
    out[order] = total
    return out


def expected_counts(model: Model, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Expected counts of starts, steps and emissions (one flat array), by the forward-backward recursion."""
    states = len(model.start)
    starts, steps, emits = np.zeros(states), np.zeros((states, states)), np.zeros(model.emit.shape)
    pieces = -(-np.diff(first) // PART)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.repeat(first[:-1], pieces) + number * PART
    length = np.minimum(PART, np.repeat(first[1:], pieces) - begin)
    order = np.argsort(-length, kind="stable")
    for k in range(0, len(order), PARTS):
        at, size = begin[order[k : k + PARTS]], length[order[k : k + PARTS]]
        running = np.searchsorted(-size, -np.arange(size[0]), "left")
        symbols = [classes[at[:n] + t] for t, n in enumerate(running)]
        likely = [model.emit[s] for s in symbols]
        ahead = []
        for t, n in enumerate(running):
            now = (ahead[-1][:n] @ model.step if t else model.start) * likely[t]
            ahead.append(now / now.sum(1, keepdims=True))
        behind, there = np.ones((running[-1], states)), []
        for t in range(len(running) - 1, -1, -1):
            chance = ahead[t].copy()
            chance[: len(behind)] *= behind
            chance /= chance.sum(1, keepdims=True)
            there.append(chance)
            if t:
                now = likely[t].copy()
                now[: len(behind)] *= behind
                before = ahead[t - 1][: len(now)]
                now /= np.einsum("ij,ij->i", before @ model.step, now)[:, None]
                steps += before.T @ now * model.step
                behind = now @ model.step.T
        starts += there[-1].sum(0)
        every, weight = np.concatenate(symbols[::-1]), np.concatenate(there)
        emits += np.column_stack([np.bincount(every, weight[:, s], len(emits)) for s in range(states)])
    return np.concatenate([starts, steps.ravel(), emits.ravel()])


def model_from_counts(counts: np.ndarray, states: int, prior: float = 100.0) -> Model:
    """The model that the counts make likeliest; every state also expects `prior` symbols of the overall mix."""
    starts, steps, emits = np.split(counts, [states, states + states * states])
    emits = emits.reshape(-1, states)
    mix = (emits.sum(1) + 0.1) / (emits.sum() + 0.1 * len(emits))
    steps, emits = steps.reshape(states, states) + 0.1, emits + prior * mix[:, None]
    return Model((starts + 0.1) / (starts + 0.1).sum(), steps / steps.sum(1, keepdims=True), emits / emits.sum(0))
