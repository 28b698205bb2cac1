"""A bidirectional LSTM layer and its training step, in numpy.

Arrays have the axes (time, sequence, unit).  Callers turn their own inputs into
``drive``, what each gate receives from the input, so that a character or word
costs one table lookup.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Adam:
    """Adam steps for a dictionary of arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self._weights, self._rate, self._steps = weights, rate, 0
        self._mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self._square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, gradients: dict[str, np.ndarray], share: float = 1.0) -> None:
        """Apply one step, its size multiplied by ``share``."""
        self._steps += 1
        norm = np.sqrt(sum(float((g ** 2).sum()) for g in gradients.values()))
        for name, gradient in gradients.items():
            gradient = gradient * min(1.0, 5.0 / (norm + 1e-9))
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.01 * (gradient ** 2 - self._square[name])
            mean = self._mean[name] / (1 - 0.9 ** self._steps)
            square = self._square[name] / (1 - 0.99 ** self._steps)
            self._weights[name] -= self._rate * share * mean / (np.sqrt(square) + 1e-6)


def lstm(drive: np.ndarray, recurrent: np.ndarray, mask: np.ndarray | None = None, keep: bool = False):
    """States of one direction; with ``keep`` also what ``lstm_gradient`` needs.

    ``mask`` is 0 where a sequence is padded; the state is 0 there.
    """
    times, sequences, width = drive.shape
    units = width // 4
    states = np.empty((times, sequences, units), np.float32)
    state = cell = np.zeros((sequences, units), np.float32)
    kept = []
    for t in range(times):
        gates = drive[t] + state @ recurrent
        flow = _sigmoid(gates[:, :3 * units])
        new = np.tanh(gates[:, 3 * units:])
        into, stay, out = flow[:, :units], flow[:, units:2 * units], flow[:, 2 * units:]
        before, cell = cell, stay * cell + into * new
        if mask is not None:
            cell = cell * mask[t][:, None]
        squashed = np.tanh(cell)
        if keep:
            kept.append((flow, new, before, squashed, state))
        state = states[t] = out * squashed
    return (states, kept) if keep else states


def lstm_gradient(d_states: np.ndarray, kept: list, recurrent: np.ndarray, mask: np.ndarray | None = None):
    """Gradients of ``drive`` and ``recurrent`` given those of the states."""
    times, sequences, units = d_states.shape
    d_drive, d_recurrent = np.empty((times, sequences, 4 * units), np.float32), np.zeros_like(recurrent)
    d_state = d_cell = np.zeros((sequences, units), np.float32)
    for t in range(times - 1, -1, -1):
        flow, new, before, squashed, state = kept[t]
        into, stay, out = flow[:, :units], flow[:, units:2 * units], flow[:, 2 * units:]
        d_state = d_state + d_states[t]
        d_cell = d_cell + d_state * out * (1 - squashed ** 2)
        if mask is not None:
            d_cell = d_cell * mask[t][:, None]
        slope = flow * (1 - flow)
        d_drive[t] = np.concatenate((d_cell * new, d_cell * before, d_state * squashed, d_cell * into), axis=1)
        d_drive[t, :, :3 * units] *= slope
        d_drive[t, :, 3 * units:] *= 1 - new ** 2
        d_recurrent += state.T @ d_drive[t]
        d_state, d_cell = d_drive[t] @ recurrent.T, d_cell * stay
    return d_drive, d_recurrent
