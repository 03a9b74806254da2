"""A small bidirectional LSTM in numpy that says yes or no to every item of a sequence."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

UNITS = 24
BATCH = 32
PASSES = 3
# Items of a sequence that are learnt from together; labelling reads sequences of any length.
WINDOW = 80


class Pages(NamedTuple):
    """Sequences one after the other: their sizes, the distinct paths, and each item's path and words."""

    sizes: np.ndarray
    paths: np.ndarray
    path: np.ndarray
    words: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _step(gates: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, ...]:
    """Input, forget and output gate, candidate, new cell and its tanh."""
    units = cell.shape[1]
    opened = _sigmoid(gates[:, : 3 * units])
    take, keep, show = opened[:, :units], opened[:, units : 2 * units], opened[:, 2 * units :]
    candidate = np.tanh(gates[:, 3 * units :])
    cell = keep * cell + take * candidate
    return take, keep, show, candidate, cell, np.tanh(cell)


class BlockLabeller:
    """Weights of both directions, keyed by name and direction (0 reads forwards, 1 backwards)."""

    def __init__(self, path_width: int, word_width: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.weights: dict[tuple[str, int], np.ndarray] = {("bias", 0): np.zeros(1, dtype=np.float32)}
        for way in (0, 1):
            shapes = {"path": (path_width, 4 * UNITS), "word": (word_width, 4 * UNITS), "state": (UNITS, 4 * UNITS), "out": (UNITS,)}
            for name, shape in shapes.items():
                self.weights[name, way] = random.normal(0, 0.15, shape).astype(np.float32)
            self.weights["start", way] = np.repeat([0, 1, 0, 0], UNITS).astype(np.float32)

    def label(self, pages: Pages, cells: int = 40_000) -> np.ndarray:
        """Yes or no for every item, in order.  Sequences of similar size are read side by side, about
        ``cells`` items at a time; a longer one is read alone, whatever its size."""
        scores = np.full(len(pages.path), self.weights["bias", 0][0])
        starts = np.cumsum(pages.sizes) - pages.sizes
        order = [i for i in np.argsort(-pages.sizes, kind="stable") if pages.sizes[i]]
        for way in (0, 1):
            by_path = pages.paths @ self.weights["path", way] + self.weights["start", way]
            first = 0
            while first < len(order):
                own = order[first : first + max(1, cells // pages.sizes[order[first]])]
                first += len(own)
                sizes, begins = pages.sizes[own], starts[own]
                hidden = cell = np.zeros((len(own), UNITS), dtype=np.float32)
                for i in range(sizes[0]):
                    # Sizes fall, so those still being read come first.
                    active = np.searchsorted(-sizes, -i, side="left")
                    items = begins[:active] + (i if way == 0 else sizes[:active] - 1 - i)
                    gates = by_path[pages.path[items]] + pages.words[items] @ self.weights["word", way]
                    gates += hidden[:active] @ self.weights["state", way]
                    _, _, show, _, cell, curved = _step(gates, cell[:active])
                    hidden = show * curved
                    scores[items] += hidden @ self.weights["out", way]
        return scores > 0

    def _gradients(self, path: np.ndarray, words: np.ndarray, wanted: np.ndarray, real: np.ndarray) -> dict:
        """Gradients of the mean cross-entropy.  Arrays are (sequences, items, ...); ``real`` marks items that exist."""
        weights, (rows, items) = self.weights, wanted.shape
        scores = np.full((rows, items), weights["bias", 0][0])
        memory = {}
        for way in (0, 1):
            inputs = path @ weights["path", way] + words @ weights["word", way] + weights["start", way]
            hidden = cell = np.zeros((rows, UNITS), dtype=np.float32)
            steps = []
            for i in range(items)[:: -1 if way else 1]:
                here = real[:, i : i + 1]
                before = (hidden, cell)
                parts = _step(inputs[:, i] + hidden @ weights["state", way], cell)
                # Places behind a sequence's end leave the state as it was.
                hidden, cell = here * parts[2] * parts[5] + (1 - here) * hidden, here * parts[4] + (1 - here) * cell
                scores[:, i] += hidden @ weights["out", way]
                steps.append((i, before, parts, hidden))
            memory[way] = steps
        error = (_sigmoid(scores) - wanted) * real / real.sum()
        found = {("bias", 0): np.array([error.sum()])}
        for way, steps in memory.items():
            to_gates = np.zeros((rows, items, 4 * UNITS), dtype=np.float32)
            to_state, to_out = np.zeros_like(weights["state", way]), np.zeros(UNITS, dtype=np.float32)
            to_hidden = to_cell = np.zeros((rows, UNITS), dtype=np.float32)
            for i, (hidden_before, cell_before), (take, keep, show, candidate, _, curved), hidden in reversed(steps):
                here = real[:, i : i + 1]
                to_out += error[:, i] @ hidden
                to_hidden = to_hidden + error[:, i : i + 1] * weights["out", way]
                inner = here * (to_cell + to_hidden * show * (1 - curved**2))
                gate = np.concatenate(
                    [
                        inner * candidate * take * (1 - take),
                        inner * cell_before * keep * (1 - keep),
                        here * to_hidden * curved * show * (1 - show),
                        inner * take * (1 - candidate**2),
                    ],
                    axis=1,
                )
                to_gates[:, i] = gate
                to_state += hidden_before.T @ gate
                to_hidden = (1 - here) * to_hidden + gate @ weights["state", way].T
                to_cell = (1 - here) * to_cell + inner * keep
            flat = to_gates.reshape(-1, 4 * UNITS)
            found["path", way] = path.reshape(-1, path.shape[2]).T @ flat
            found["word", way] = words.reshape(-1, words.shape[2]).T @ flat
            found |= {("state", way): to_state, ("out", way): to_out, ("start", way): flat.sum(axis=0)}
        return found


def train_labeller(pages: Pages, labels: np.ndarray, seed: int = 7) -> BlockLabeller:
    """Fit a labeller with Adam on windows of the given sequences, those of similar size together."""
    model = BlockLabeller(pages.paths.shape[1], pages.words.shape[1], seed)
    random = np.random.default_rng(seed)
    starts = np.cumsum(pages.sizes) - pages.sizes
    windows = sorted(
        (min(WINDOW, size - place), start + place)
        for start, size in zip(starts.tolist(), pages.sizes.tolist())
        for place in range(0, size, WINDOW)
    )
    batches = [windows[i : i + BATCH] for i in range(0, len(windows), BATCH)]
    mean = {name: np.zeros_like(value) for name, value in model.weights.items()}
    spread = {name: np.zeros_like(value) for name, value in model.weights.items()}
    step = 0
    for turn in range(PASSES):
        for number in random.permutation(len(batches)):
            sizes, begins = map(np.array, zip(*batches[number]))
            real = (np.arange(sizes.max()) < sizes[:, None]).astype(np.float32)
            items = np.where(real > 0, begins[:, None] + np.arange(sizes.max()), 0)
            gradients = model._gradients(pages.paths[pages.path[items]], pages.words[items], labels[items], real)
            step += 1
            for name, gradient in gradients.items():
                mean[name] = 0.9 * mean[name] + 0.1 * gradient
                spread[name] = 0.99 * spread[name] + 0.01 * gradient**2
                rate = 0.01 / (1 + turn) / (1 - 0.9**step)
                model.weights[name] = (
                    model.weights[name] - rate * mean[name] / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
                ).astype(np.float32)
    return model
