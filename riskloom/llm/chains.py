"""Forward and backward recursions over many hidden-state sequences at once.

Arguments: ``emission`` (n, k) holds the likelihood of each step's observation;
``first`` (n,) marks the steps that begin a sequence, with weights ``start`` (k,);
``move`` (k, k) leads from state to state.

The steps are laid out in rows. One sweep over the columns multiplies each row's
matrices, so that the weights at the ends of all rows are known; further sweeps fill
in the steps. The results are those of the plain recursions.
"""

from __future__ import annotations

import numpy as np

WIDTH = 256


def _laid_out(emission: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns of steps, (WIDTH, rows, k) and (WIDTH, rows); what fills up the last row begins a sequence of its own."""
    n, k = emission.shape
    rows = -(-n // WIDTH)
    e, f = np.ones((rows * WIDTH, k)), np.ones(rows * WIDTH, dtype=bool)
    e[:n], f[:n] = emission, first
    return np.ascontiguousarray(e.reshape(rows, WIDTH, k).transpose(1, 0, 2)), np.ascontiguousarray(f.reshape(rows, WIDTH).T)


def _through(e: np.ndarray, f: np.ndarray, move: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each row, the matrix that leads from the weights before it to those at its end, up to a factor."""
    _, rows, k = e.shape
    out = np.broadcast_to(np.eye(k), (rows, k, k)).copy()
    for c in range(WIDTH):
        new = np.flatnonzero(f[c])
        begun = out[new].sum(axis=2, keepdims=True) * start
        out = (out.reshape(-1, k) @ move).reshape(rows, k, k)
        out[new] = begun
        out *= e[c][:, None, :]
        if c % 8 == 7:
            out /= out.max(axis=(1, 2), keepdims=True)
    return out


def _forward(e: np.ndarray, f: np.ndarray, move: np.ndarray, start: np.ndarray, through: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    now, at = np.full(len(start), 1 / len(start)), np.empty(e.shape[1:])
    for r, matrix in enumerate(through):
        at[r] = now
        now = now @ matrix
        now /= now.sum()
    weights, scale, one = np.empty(e.shape), np.empty(f.shape), np.ones(len(start))
    for c in range(WIDTH):
        at = at @ move
        at[f[c]] = start
        at *= e[c]
        scale[c] = at @ one
        at /= scale[c][:, None]
        weights[c] = at
    return weights, scale


def forward(emission: np.ndarray, first: np.ndarray, move: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State weights (n, k), which sum to 1 at each step, and what they were divided by (n,)."""
    n, k = emission.shape
    e, f = _laid_out(emission, first)
    weights, scale = _forward(e, f, move, start, _through(e, f, move, start))
    return weights.transpose(1, 0, 2).reshape(-1, k)[:n], scale.T.reshape(-1)[:n]


def posterior(emission: np.ndarray, first: np.ndarray, move: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each step's state probabilities (n, k), the expected number of moves between states (k, k), and each step's scale."""
    n, k = emission.shape
    e, f = _laid_out(emission, first)
    through = _through(e, f, move, start)
    weights, scale = _forward(e, f, move, start, through)
    now, after = np.ones(k), np.empty((e.shape[1], k))
    for r in range(len(through) - 1, -1, -1):
        after[r] = now
        now = through[r] @ now
        now /= now.max()
    moves, one, back = np.zeros((k, k)), np.ones(k), np.ascontiguousarray(move.T)
    for c in range(WIDTH - 1, -1, -1):
        # A row's first step follows the last step of the row before.
        before = weights[c - 1] if c else np.concatenate([np.full((1, k), 1 / k), weights[-1][:-1]])
        new = np.flatnonzero(f[c])
        ahead = e[c] * after
        after = ahead @ back
        states = before * after
        share = (1 / (states @ one))[:, None]
        after *= share
        after[new] = 1
        states *= share
        states[new] = before[new]
        share[new] = 0
        ahead *= share
        moves += before.T @ ahead
        if c:
            weights[c - 1] = states
        else:
            weights[-1][:-1] = states[1:]
    return weights.transpose(1, 0, 2).reshape(-1, k)[:n], moves * move, scale.T.reshape(-1)[:n]
