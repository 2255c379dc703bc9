"""A small sequence tagger in numpy: a bidirectional LSTM over characters, decoded by a CRF."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class Tagger:
    """Emission scores come from the LSTM, ``step`` holds the score of each tag after each other."""

    def __init__(self, symbols: int, tags: int, hidden: int = 20, seed: int = 3):
        rng = np.random.default_rng(seed)

        def weights(*shape):
            return (rng.standard_normal(shape) * 0.3 / np.sqrt(shape[0] / 8)).astype(np.float32)

        self.hidden = hidden
        self.parts = {"out": weights(2 * hidden, tags), "bias": np.zeros(tags, np.float32),
                      "step": np.zeros((tags, tags), np.float32)}
        for way in ("ahead", "back"):
            self.parts |= {f"{way}_in": weights(symbols, 4 * hidden), f"{way}_rec": weights(hidden, 4 * hidden)}
            self.parts[f"{way}_in"][:, hidden:2 * hidden] += 1  # remember by default

    def _run(self, x: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """Hidden states over (time, batch) symbols."""
        given, rec, h = self.parts[f"{way}_in"], self.parts[f"{way}_rec"], self.hidden
        state = cell = np.zeros((x.shape[1], h), np.float32)
        out = np.empty((*x.shape, h), np.float32)
        for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
            gates = given[x[t]] + state @ rec
            gates[:, :3 * h] = _sigmoid(gates[:, :3 * h])
            gates[:, 3 * h:] = np.tanh(gates[:, 3 * h:])
            before, last = cell, state
            cell = gates[:, h:2 * h] * cell + gates[:, :h] * gates[:, 3 * h:]
            bent = np.tanh(cell)
            state = out[t] = gates[:, 2 * h:3 * h] * bent
            if trace is not None:
                trace.append((t, gates, before, last, bent))
        return out

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Score of every tag at every place of (batch, time) symbols."""
        x = np.ascontiguousarray(x.T)
        states = np.concatenate([self._run(x, "ahead"), self._run(x, "back")], 2)
        return (states @ self.parts["out"] + self.parts["bias"]).transpose(1, 0, 2)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Best tag path for each (batch, time, tags) of emission scores."""
        step, best = self.parts["step"], scores[:, 0]
        back = np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            options = best[:, :, None] + step
            back[:, t] = options.argmax(1)
            best = options.max(1) + scores[:, t]
        path = np.zeros(scores.shape[:2], np.int8)
        path[:, -1] = best.argmax(1)
        rows = np.arange(len(scores))
        for t in range(scores.shape[1] - 1, 0, -1):
            path[:, t - 1] = back[rows, t, path[:, t]]
        return path

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the paths' mean negative log likelihood; x and y are (time, batch)."""
        p, h, (length, batch) = self.parts, self.hidden, x.shape
        traces: dict[str, list] = {"ahead": [], "back": []}
        states = np.concatenate([self._run(x, way, trace) for way, trace in traces.items()], 2)
        scores, step = states @ p["out"] + p["bias"], p["step"]
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, length):
            alpha[t] = _log_sum(alpha[t - 1][:, :, None] + step, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            beta[t] = _log_sum(step + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        wrong = np.exp(alpha + beta - total[:, None])
        pairs = np.exp(alpha[:-1, :, :, None] + step + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
        np.subtract.at(pairs, (y[:-1], y[1:]), 1)
        wrong[np.arange(length)[:, None], np.arange(batch), y] -= 1
        out = {"step": pairs, "out": np.einsum("tbh,tbk->hk", states, wrong), "bias": wrong.sum((0, 1))}
        into = wrong @ p["out"].T
        for way, part in (("ahead", into[..., :h]), ("back", into[..., h:])):
            given, rec = np.zeros_like(p[f"{way}_in"]), np.zeros_like(p[f"{way}_rec"])
            d_state = d_cell = np.zeros((batch, h), np.float32)
            for t, gates, before, last, bent in reversed(traces[way]):
                i, f, o, g = np.split(gates, 4, 1)
                d_state = d_state + part[t]
                d_cell = d_cell + d_state * o * (1 - bent * bent)
                d = np.concatenate([d_cell * g * i * (1 - i), d_cell * before * f * (1 - f),
                                    d_state * bent * o * (1 - o), d_cell * i * (1 - g * g)], 1)
                np.add.at(given, x[t], d)
                rec += last.T @ d
                d_state, d_cell = d @ p[f"{way}_rec"].T, d_cell * f
            out |= {f"{way}_in": given, f"{way}_rec": rec}
        return {k: v / batch for k, v in out.items()}

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.02,
              seed: int = 3) -> None:
        """Fits to (examples, time) symbols and tags, by Adam on random batches."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.parts.items()}
        spread = {k: np.zeros_like(v) for k, v in self.parts.items()}
        for n in range(1, steps + 1):
            chosen = rng.integers(0, len(x), min(batch, len(x)))
            found = self._gradients(np.ascontiguousarray(x[chosen].T), np.ascontiguousarray(y[chosen].T))
            size = np.sqrt(sum(float((g * g).sum()) for g in found.values()))
            for k, g in found.items():
                g = g * min(1.0, 5 / (size + 1e-9))
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g * g - spread[k])
                self.parts[k] -= (rate * (1 - n / (steps + 1)) * mean[k] / (1 - 0.9 ** n)
                                  / (np.sqrt(spread[k] / (1 - 0.99 ** n)) + 1e-6)).astype(np.float32)
