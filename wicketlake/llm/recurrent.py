"""A small bidirectional LSTM that labels every item of a sequence, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: np.ndarray, x: np.ndarray, keep: bool = True) -> tuple[np.ndarray, list]:
    """Hidden states for x (time, sequence, feature); w holds input, state and bias rows.

    With ``keep`` also what :func:`_backward` needs of every step."""
    size = w.shape[1] // 4
    h = c = np.zeros((x.shape[1], size), np.float32)
    given = x @ w[:x.shape[2]] + w[-1]
    out, steps = np.zeros((*x.shape[:2], size), np.float32), []
    for t in range(len(x)):
        gates = given[t] + h @ w[x.shape[2]:-1]
        i, f, o = (_sigmoid(gates[:, k * size:(k + 1) * size]) for k in range(3))
        g = np.tanh(gates[:, 3 * size:])
        before, last = c, h
        c = f * c + i * g
        h = o * np.tanh(c)
        out[t] = h
        if keep:
            steps.append((i, f, o, g, c, before, last))
    return out, steps


def _backward(w: np.ndarray, x: np.ndarray, steps: list, slope: np.ndarray) -> np.ndarray:
    """Gradient of ``w`` from the gradient of the hidden states."""
    grad, size, width = np.zeros_like(w), w.shape[1] // 4, x.shape[2]
    dh = dc = np.zeros((x.shape[1], size), np.float32)
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, c, before, last = steps[t]
        dh, tanh = dh + slope[t], np.tanh(c)
        dc = dc + dh * o * (1 - tanh ** 2)
        gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g ** 2)], 1)
        grad[:width] += x[t].T @ gates
        grad[width:-1] += last.T @ gates
        grad[-1] += gates.sum(0)
        dh, dc = gates @ w[width:-1].T, dc * f
    return grad


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(forward, backward, mask), each (time, sequence, ...); both directions start at the first item read."""
    longest = max(map(len, sequences))
    there = np.zeros((longest, len(sequences), sequences[0].shape[1]), np.float32)
    back, mask = np.zeros_like(there), np.zeros((longest, len(sequences)), bool)
    for n, s in enumerate(sequences):
        there[:len(s), n], back[:len(s), n], mask[:len(s), n] = s, s[::-1], True
    return there, back, mask


def _turned(x: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Each sequence in reverse, padding left at the end."""
    at = np.where(mask, mask.sum(0) - 1 - np.arange(len(x))[:, None], np.arange(len(x))[:, None])
    return np.take_along_axis(x, at[:, :, None], 0)


class Labeller:
    """Gives every item of a sequence the probability of label 1."""

    def __init__(self, width: int, size: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.w = [rng.normal(0, 0.15, (width + size + 1, 4 * size)).astype(np.float32) for _ in range(2)]
        self.w.append(rng.normal(0, 0.15, (2 * size + 1, 1)).astype(np.float32))

    def _run(self, sequences: list[np.ndarray], keep: bool = True):
        there, back, mask = _padded(sequences)
        a, steps_a = _forward(self.w[0], there, keep)
        b, steps_b = _forward(self.w[1], back, keep)
        states = np.concatenate([a, _turned(b, mask)], 2)
        return _sigmoid(states @ self.w[2][:-1] + self.w[2][-1])[:, :, 0], states, mask, (there, steps_a), (back, steps_b)

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], epochs: int = 25, batch: int = 25, rate: float = 0.01) -> Labeller:
        """Minimise the log loss with Adam; the order of sequences is the same in every run."""
        rng = np.random.default_rng(1)
        mean, spread, step = [np.zeros_like(w) for w in self.w], [np.zeros_like(w) for w in self.w], 0
        for _ in range(epochs):
            order = rng.permutation(len(sequences))
            for part in np.split(order, range(batch, len(order), batch)):
                p, states, mask, (x, steps), (y, steps_back) = self._run([sequences[n] for n in part])
                truth = np.zeros_like(p)
                for k, n in enumerate(part):
                    truth[:len(labels[n]), k] = labels[n]
                error = ((p - truth) * mask / mask.sum())[:, :, None].astype(np.float32)
                slope, size = error @ self.w[2][:-1].T, states.shape[2] // 2
                grads = [_backward(self.w[0], x, steps, slope[:, :, :size]),
                         _backward(self.w[1], y, steps_back, _turned(slope[:, :, size:], mask)),
                         np.append((states * error).sum((0, 1)), error.sum())[:, None].astype(np.float32)]
                step += 1
                for w, g, m, s in zip(self.w, grads, mean, spread, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        return self

    def label(self, sequences: list[np.ndarray], most: int = 20_000) -> list[np.ndarray]:
        """Probabilities for each sequence; those of similar length run together, ``most`` items at a time."""
        out: list[np.ndarray] = [np.zeros(0)] * len(sequences)
        order = sorted((n for n in range(len(sequences)) if len(sequences[n])), key=lambda n: len(sequences[n]))
        while order:
            count = 1
            while count < len(order) and len(sequences[order[count]]) * (count + 1) <= most:
                count += 1
            part, order = order[:count], order[count:]
            p = self._run([sequences[n] for n in part], keep=False)[0]
            for k, n in enumerate(part):
                out[n] = p[:len(sequences[n]), k]
        return out
