"""A small bidirectional LSTM in numpy that labels every item of a sequence.

Two recurrent passes, one from each end, give each item a state that depends on
the whole sequence; a logistic unit on both states decides. Arrays are laid out
(time, batch, features); shorter sequences are padded at their end.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _reversed(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each sequence back to front, its padding still at the end."""
    steps = np.arange(len(x))[:, None]
    index = np.where(steps < lengths, lengths - 1 - steps, steps)
    return np.take_along_axis(x, index[:, :, None], axis=0)


class BlockLstm:
    """Weights for ``features`` inputs and ``hidden`` units per direction."""

    def __init__(self, features: int, hidden: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {}
        for side in ("forward", "backward"):
            self.weights[f"{side}_in"] = rng.normal(0, 0.2, (features, 4 * hidden))
            self.weights[f"{side}_state"] = rng.normal(0, 0.2, (hidden, 4 * hidden))
            self.weights[f"{side}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)
        self.weights["out"] = rng.normal(0, 0.2, 2 * hidden)
        self.weights["out_bias"] = np.zeros(1)

    def _run(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction, and what training needs of each step."""
        into = x @ self.weights[f"{side}_in"] + self.weights[f"{side}_bias"]
        state = memory = np.zeros((x.shape[1], self.hidden))
        states, steps = np.empty((*x.shape[:2], self.hidden)), []
        for t, z in enumerate(into):
            z = z + state @ self.weights[f"{side}_state"]
            gates = _sigmoid(z[:, :3 * self.hidden])
            add, keep, show = np.split(gates, 3, axis=1)
            new = np.tanh(z[:, 3 * self.hidden:])
            before, last = memory, state
            memory = keep * memory + add * new
            state = show * np.tanh(memory)
            states[t] = state
            steps.append((add, keep, show, new, before, memory, last))
        return states, steps

    def predict(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each item, shape (time, batch)."""
        ahead = self._run("forward", x)[0]
        back = _reversed(self._run("backward", _reversed(x, lengths))[0], lengths)
        both = np.concatenate([ahead, back], axis=2)
        return _sigmoid(both @ self.weights["out"] + self.weights["out_bias"])

    def _gradients_of(self, side: str, x: np.ndarray, steps: list, wanted: np.ndarray) -> dict:
        """Back-propagate ``wanted``, the loss gradient of every state, through time."""
        state_weights = self.weights[f"{side}_state"]
        into, state_gradient = np.empty((*x.shape[:2], 4 * self.hidden)), np.zeros_like(state_weights)
        from_state = from_memory = np.zeros((x.shape[1], self.hidden))
        for t in range(len(x) - 1, -1, -1):
            add, keep, show, new, before, memory, last = steps[t]
            state = wanted[t] + from_state
            shown = np.tanh(memory)
            kept = from_memory + state * show * (1 - shown ** 2)
            z = np.concatenate([kept * new * add * (1 - add), kept * before * keep * (1 - keep),
                                state * shown * show * (1 - show), kept * add * (1 - new ** 2)], axis=1)
            into[t] = z
            state_gradient += last.T @ z
            from_state, from_memory = z @ state_weights.T, kept * keep
        return {f"{side}_in": np.einsum("tbf,tbz->fz", x, into, optimize=True),
                f"{side}_state": state_gradient, f"{side}_bias": into.sum(axis=(0, 1))}

    def gradients(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
        """Mean log loss over all items and its gradient by weight."""
        turned = _reversed(x, lengths)
        (ahead, ahead_steps), (back, back_steps) = self._run("forward", x), self._run("backward", turned)
        both = np.concatenate([ahead, _reversed(back, lengths)], axis=2)
        p = _sigmoid(both @ self.weights["out"] + self.weights["out_bias"])
        real = np.arange(len(x))[:, None] < lengths
        error = np.where(real, p - labels, 0) / real.sum()
        loss = -np.log(np.where(labels > 0.5, p, 1 - p)[real] + 1e-12).mean()
        wanted = error[:, :, None] * self.weights["out"]
        found = {"out": np.einsum("tb,tbh->h", error, both), "out_bias": np.array([error.sum()])}
        found |= self._gradients_of("forward", x, ahead_steps, wanted[:, :, :self.hidden])
        found |= self._gradients_of("backward", turned, back_steps,
                                    _reversed(wanted[:, :, self.hidden:], lengths))
        return float(loss), found

    def fit(self, batches, rate: float = 0.02) -> float:
        """Adam over (x, lengths, labels) batches; returns the last loss."""
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square, loss = {k: np.zeros_like(w) for k, w in self.weights.items()}, float("nan")
        for step, batch in enumerate(batches, 1):
            loss, found = self.gradients(*batch)
            for k, g in found.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                self.weights[k] = self.weights[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
        return loss
