"""A bidirectional LSTM that labels every element of a sequence, in numpy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SequenceLabeller:
    """Two LSTMs, one in each direction, and a logistic output over both states."""

    def __init__(self, inputs: int, hidden: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        scale = 1 / np.sqrt(inputs + hidden)
        self.weights = {
            f"{side}{part}": rng.normal(0, scale, shape).astype(np.float32)
            for side in "fb"
            for part, shape in (("x", (inputs, 4 * hidden)), ("h", (hidden, 4 * hidden)))
        }
        for side in "fb":
            bias = np.zeros(4 * hidden, np.float32)
            bias[hidden : 2 * hidden] = 1  # remember by default
            self.weights[side + "b"] = bias
        self.weights["o"] = rng.normal(0, 0.1, 2 * hidden).astype(np.float32)
        self.weights["ob"] = np.zeros(1, np.float32)

    def _run(self, x: np.ndarray, mask: np.ndarray, side: str, start=None, tape: list | None = None):
        """States of one direction and its last state; ``x`` is [time, sequence, input], ``mask`` 0 after the end.

        ``start`` is the state to go on from.  Training passes a ``tape`` that records every step.
        """
        w, n = self.weights, self.hidden
        steps, batch, _ = x.shape
        h, c = start or (np.zeros((batch, n), np.float32),) * 2
        projected = x @ w[side + "x"] + w[side + "b"]
        states = np.zeros((steps, batch, n), np.float32)
        for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
            gates = projected[t] + h @ w[side + "h"]
            i, f, o = (_sigmoid(gates[:, k * n : (k + 1) * n]) for k in range(3))
            g = np.tanh(gates[:, 3 * n :])
            new = f * c + i * g
            out = np.tanh(new)
            if tape is not None:
                tape.append((t, i, f, o, g, c, out, h))
            m = mask[t][:, None]
            h, c = m * o * out + (1 - m) * h, m * new + (1 - m) * c
            states[t] = h
        return states, (h, c)

    def _predict(self, x: np.ndarray, mask: np.ndarray, tapes: tuple = (None, None)):
        both = np.concatenate([self._run(x, mask, side, tape=tape)[0] for side, tape in zip("fb", tapes)], axis=2)
        return _sigmoid(both @ self.weights["o"] + self.weights["ob"]), both

    @staticmethod
    def _pad(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        longest = max(map(len, rows))
        x = np.zeros((longest, len(rows), rows[0].shape[1]), np.float32)
        mask = np.zeros((longest, len(rows)), np.float32)
        for k, row in enumerate(rows):
            x[: len(row), k], mask[: len(row), k] = row, 1
        return x, mask

    def predict(self, rows: list[np.ndarray], together: int = 256) -> list[np.ndarray]:
        """Probability of label 1 for every element of every sequence (none may be empty)."""
        out: list[np.ndarray] = [np.zeros(0)] * len(rows)
        order = sorted(range(len(rows)), key=lambda k: len(rows[k]))
        at = 0
        while at < len(order):
            some = order[at : at + together]
            while len(some) > 1 and len(rows[some[-1]]) * len(some) > 50_000:
                some = some[: len(some) // 2]
            at += len(some)
            p, _ = self._predict(*self._pad([rows[k] for k in some]))
            for column, k in enumerate(some):
                out[k] = p[: len(rows[k]), column]
        return out

    def predict_long(self, part: Callable[[int, int], np.ndarray], length: int, size: int = 4096) -> np.ndarray:
        """As ``predict`` for one sequence, given in parts, so that only one part is in memory."""
        total, n = np.full(length, self.weights["ob"][0]), self.hidden
        starts = range(0, length, size)
        for side, order, out in (("f", starts, self.weights["o"][:n]), ("b", reversed(starts), self.weights["o"][n:])):
            state = None
            for at in order:
                x = part(at, at + size)[:, None]
                states, state = self._run(x, np.ones(x.shape[:2], np.float32), side, state)
                total[at : at + size] += states[:, 0] @ out
        return _sigmoid(total)

    def _gradients(self, x, mask, y) -> dict[str, np.ndarray]:
        w, n = self.weights, self.hidden
        tapes: tuple[list, list] = ([], [])
        p, both = self._predict(x, mask, tapes)
        error = (p - y) * mask / mask.sum()
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["o"], grads["ob"] = np.einsum("tb,tbh->h", error, both), np.array([error.sum()], np.float32)
        for d, (side, tape) in enumerate(zip("fb", tapes)):
            above = error[:, :, None] * w["o"][d * n : (d + 1) * n]
            dh = dc = np.zeros((x.shape[1], n), np.float32)
            for t, i, f, o, g, c, out, h in reversed(tape):
                m = mask[t][:, None]
                total = dh + above[t]
                do = total * m * out
                dnew = total * m * o * (1 - out**2) + dc * m
                gate = np.concatenate(
                    [dnew * g * i * (1 - i), dnew * c * f * (1 - f), do * o * (1 - o), dnew * i * (1 - g**2)], axis=1
                )
                grads[side + "x"] += x[t].T @ gate
                grads[side + "h"] += h.T @ gate
                grads[side + "b"] += gate.sum(axis=0)
                dh = gate @ w[side + "h"].T + total * (1 - m)
                dc = dnew * f + dc * (1 - m)
        return grads

    def fit(self, rows: list[np.ndarray], labels: list[np.ndarray], epochs: int = 8, batch: int = 32, rate: float = 0.01):
        """Adam over shuffled batches; the result depends only on the data and the seed."""
        rng = np.random.default_rng(1)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), batch):
                some = order[at : at + batch]
                x, mask = self._pad([rows[k] for k in some])
                y = np.zeros_like(mask)
                for column, k in enumerate(some):
                    y[: len(labels[k]), column] = labels[k]
                step += 1
                for k, g in self._gradients(x, mask, y).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    fix = np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    self.weights[k] = self.weights[k] - rate * fix * first[k] / (np.sqrt(second[k]) + 1e-8)
        return self
