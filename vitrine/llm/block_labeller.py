"""A bidirectional LSTM that tells which blocks of a page belong to its main text.

Each block is a vector: hashed names of the elements it stands in, hashed words, its length
and how much of it is linked. One LSTM reads the blocks from the first, another from the
last, so each decision knows the whole page.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np

from vitrine.llm.page_blocks import Block

NAME_BITS, WORD_BITS = 128, 24
INPUTS = NAME_BITS + WORD_BITS + 3
HIDDEN = 20

_WORD = re.compile(r"\w+")


class _Places(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        place = self[word] = crc32(word.encode()) % WORD_BITS
        return place


_word_places = _Places()
_path_vectors: dict[tuple, np.ndarray] = {}


def _path_vector(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    """Hashed names of all elements, and apart from them that of the last."""
    if (vector := _path_vectors.get(path)) is None:
        if len(_path_vectors) > 20_000:
            _path_vectors.clear()
        vector = np.zeros(NAME_BITS, np.float32)
        for element in path:
            for name in element:
                vector[crc32(name.encode()) % NAME_BITS] = 1
        if path:
            vector[crc32(b"last " + path[-1][0].encode()) % NAME_BITS] = 1
        _path_vectors[path] = vector
    return vector


def page_matrix(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, block in zip(out, blocks):
        row[:NAME_BITS] = _path_vector(block.path)
        places = [_word_places[w] for w in _WORD.findall(block.text.lower())]
        if places:
            row[NAME_BITS:-3] = np.sqrt(np.bincount(places, minlength=WORD_BITS) / len(places))
        row[-3:] = np.log1p(len(block.text)) / 6, min(1.0, block.linked / len(block.text)), len(places) < 4
    return out


def new_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    """For each direction (f, b): inputs, states and constants of the gates; then the output."""
    weights = {}
    for way in "fb":
        weights[f"{way}_in"] = rng.normal(0, 0.1, (INPUTS, 4 * HIDDEN))
        weights[f"{way}_state"] = rng.normal(0, HIDDEN**-0.5, (HIDDEN, 4 * HIDDEN))
        weights[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)  # remember at first
    return weights | {"out": rng.normal(0, 0.1, 2 * HIDDEN), "out_bias": np.zeros(1)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(x: np.ndarray, w_in: np.ndarray, w_state: np.ndarray, bias: np.ndarray, memory: list | None = None) -> np.ndarray:
    """States after each step of ``x`` (steps, pages, inputs). ``memory`` collects what learning needs."""
    seen = x @ w_in + bias
    state = cell = np.zeros((x.shape[1], HIDDEN), x.dtype)
    states = np.empty((*x.shape[:2], HIDDEN), x.dtype)
    for t in range(len(x)):
        z = seen[t] + state @ w_state
        gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        let_in, keep, show = np.split(gates, 3, axis=1)
        before, previous = cell, state
        cell = keep * cell + let_in * new
        shown = np.tanh(cell)
        states[t] = state = show * shown
        if memory is not None:
            memory.append((let_in, keep, show, new, before, previous, shown))
    return states


def _turned(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each page's steps in reverse order; padding stays at the end."""
    steps = np.arange(len(x))[:, None]
    order = np.where(steps < lengths, lengths - 1 - steps, steps)
    return np.take_along_axis(x, order[:, :, None], axis=0)


def _margins(weights: dict, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ahead = _read(x, weights["f_in"], weights["f_state"], weights["f_bias"])
    back = _turned(_read(_turned(x, lengths), weights["b_in"], weights["b_state"], weights["b_bias"]), lengths)
    return np.concatenate([ahead, back], axis=2) @ weights["out"] + weights["out_bias"]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), pages[0].dtype)
    for i, page in enumerate(pages):
        x[: len(page), i] = page
    return x, lengths


def label_pages(weights: dict, pages: list[list[Block]], cells: int = 20_000) -> list[np.ndarray]:
    """For each page, which of its blocks belong to the main text. Pages of similar length are
    read together, with about ``cells`` blocks at a time."""
    out = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]), reverse=True)
    while order:
        own, order = np.split(order, [max(1, cells // len(pages[order[0]]))])
        order = list(order)
        x, lengths = _padded([page_matrix(pages[i]) for i in own])
        margins = _margins(weights, x, lengths)
        for column, i in enumerate(own):
            out[i] = margins[: len(pages[i]), column] > 0
    return out


def _gradients(weights: dict, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss over all blocks, by backpropagation through time."""
    turned, memories = {"f": x, "b": _turned(x, lengths)}, {"f": [], "b": []}
    states = {w: _read(turned[w], weights[f"{w}_in"], weights[f"{w}_state"], weights[f"{w}_bias"], memories[w]) for w in "fb"}
    both = np.concatenate([states["f"], _turned(states["b"], lengths)], axis=2)
    real = np.arange(len(x))[:, None] < lengths
    error = np.where(real, _sigmoid(both @ weights["out"] + weights["out_bias"]) - labels, 0) / real.sum()
    out = {"out": np.einsum("tb,tbh->h", error, both), "out_bias": np.array([error.sum()])}
    for k, way in enumerate("fb"):
        wanted = error[:, :, None] * weights["out"][k * HIDDEN : (k + 1) * HIDDEN]
        wanted = wanted if way == "f" else _turned(wanted, lengths)
        d_state = d_cell = np.zeros((x.shape[1], HIDDEN))
        d_z = np.empty((*x.shape[:2], 4 * HIDDEN))
        d_recurrent = np.zeros_like(weights[f"{way}_state"])
        for t in range(len(x) - 1, -1, -1):
            let_in, keep, show, new, before, previous, shown = memories[way][t]
            d_state = d_state + wanted[t]
            d_cell = d_cell + d_state * show * (1 - shown**2)
            d_z[t] = np.concatenate([
                d_cell * new * let_in * (1 - let_in), d_cell * before * keep * (1 - keep),
                d_state * shown * show * (1 - show), d_cell * let_in * (1 - new**2),
            ], axis=1)
            d_recurrent += previous.T @ d_z[t]
            d_cell, d_state = d_cell * keep, d_z[t] @ weights[f"{way}_state"].T
        out |= {f"{way}_in": np.einsum("tbi,tbz->iz", turned[way], d_z, optimize=True), f"{way}_state": d_recurrent, f"{way}_bias": d_z.sum((0, 1))}
    return out


def train_labeller(pages: list[list[Block]], labels: list[np.ndarray], epochs: int = 12, batch: int = 24, rate: float = 0.01, seed: int = 3) -> dict[str, np.ndarray]:
    """Weights learned from pages whose blocks are labelled, by Adam steps over batches of pages."""
    rng = np.random.default_rng(seed)
    weights, step = new_weights(rng), 0
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    matrices = [np.column_stack([page_matrix(p), y]) for p, y in zip(pages, labels) if p]
    for epoch in range(epochs):
        order = rng.permutation(len(matrices))
        for start in range(0, len(order), batch):
            x, lengths = _padded([matrices[i] for i in order[start : start + batch]])
            step += 1
            for k, g in _gradients(weights, x[:, :, :-1].astype(np.float64), lengths, x[:, :, -1]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                weights[k] = weights[k] - pace * mean[k] / (np.sqrt(square[k]) + 1e-8)
    return {k: v.astype(np.float32) for k, v in weights.items()}
