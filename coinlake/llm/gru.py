"""A small bidirectional gated recurrent network in numpy, with training by
backpropagation through time.

Time runs along the first axis. Gates use a clipped line instead of the logistic
curve and the candidate state a clipped identity instead of tanh: they train as
well on these tasks and take a tenth of the time when scoring. Inputs come as projections of width
3 * hidden in the order update, reset, candidate. A padded position has the projection
``PAD_GATE`` in its update part, which keeps the state unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

PAD_GATE = 1e4


def pad_projection(hidden: int) -> np.ndarray:
    """Input projection of a padded position: the state passes through."""
    row = np.zeros(3 * hidden, np.float32)
    row[:hidden] = PAD_GATE
    return row


def run(inputs: Callable[[int], np.ndarray], steps: int, u: np.ndarray,
        backward: bool = False) -> np.ndarray:
    """States (time, hidden, batch) of one direction, for scoring.

    ``inputs(t)`` gives the projections of step t as (3 * hidden, batch), an
    array that is overwritten. The batch runs along the last axis here, so that
    every operation goes through memory in order.
    """
    hidden, across = u.shape[0], np.ascontiguousarray(u.T)
    states = h = s = None
    for t in range(steps - 1, -1, -1) if backward else range(steps):
        g = inputs(t)
        if states is None:
            states = np.empty((steps, hidden, g.shape[1]), np.float32)
            h, s = np.zeros((hidden, g.shape[1]), np.float32), np.empty_like(g)
        np.matmul(across, h, out=s)
        gates, candidate = g[:2 * hidden], g[2 * hidden:]
        gates += s[:2 * hidden]
        gates *= 0.25
        gates += 0.5
        np.clip(gates, 0, 1, out=gates)
        s[2 * hidden:] *= gates[hidden:]
        candidate += s[2 * hidden:]
        np.clip(candidate, -1, 1, out=candidate)
        new = states[t]
        np.subtract(h, candidate, out=new)
        new *= gates[:hidden]
        new += candidate
        h = new
    return states


def run_for_training(x: np.ndarray, u: np.ndarray, backward: bool = False):
    """States of one direction, and what ``gradients`` needs."""
    steps, batch, width = x.shape
    hidden = width // 3
    states = np.zeros((steps, batch, hidden), np.float32)
    kept = []
    h = np.zeros((batch, hidden), np.float32)
    for t in range(steps - 1, -1, -1) if backward else range(steps):
        s = h @ u
        raw = 0.25 * (x[t, :, :2 * hidden] + s[:, :2 * hidden]) + 0.5
        gates = np.clip(raw, 0, 1)
        z, r = gates[:, :hidden], gates[:, hidden:]
        pre = x[t, :, 2 * hidden:] + r * s[:, 2 * hidden:]
        n = np.clip(pre, -1, 1)
        kept.append((t, h, s[:, 2 * hidden:], (raw > 0) & (raw < 1), z, r, n, np.abs(pre) < 1))
        h = n + z * (h - n)
        states[t] = h
    return states, kept


def gradients(kept: list, u: np.ndarray, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input projections and of ``u``, from those of the states."""
    hidden = u.shape[0]
    d_x = np.zeros((*d_states.shape[:2], 3 * hidden), np.float32)
    d_u = np.zeros_like(u)
    d_h = np.zeros_like(d_states[0])
    for t, h, s_n, open_gates, z, r, n, open_n in reversed(kept):
        d_h = d_h + d_states[t]
        d_n = d_h * (1 - z) * open_n
        d_gates = np.concatenate([d_h * (h - n), d_n * s_n], axis=1) * open_gates * 0.25
        d_x[t, :, :2 * hidden] = d_gates
        d_x[t, :, 2 * hidden:] = d_n
        d_s = np.concatenate([d_gates, d_n * r], axis=1)
        d_u += h.T @ d_s
        d_h = d_h * z + d_s @ u.T
    return d_x, d_u


class Adam:
    """Gradient steps with running moments, for a dict of arrays changed in place."""

    def __init__(self, params: dict[str, np.ndarray], rate: float = 0.01):
        self.params, self.rate, self.steps = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        scale = min(1.0, 5.0 / max(norm, 1e-12))
        rate = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for k, g in grads.items():
            g = g * scale
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.params[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(np.float32)
