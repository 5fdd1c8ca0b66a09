"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Both directions run side by side over many windows at once. Label 0 means that
a character is plain.
"""

from __future__ import annotations

import numpy as np

#: Characters are told apart up to here; capitals, digits and later ones are folded. The last symbol is padding.
ASCII = 128
PAD = ASCII + 1
SYMBOL = np.arange(ASCII + 1, dtype=np.uint8)
SYMBOL[ord("A"):ord("Z") + 1] += 32
SYMBOL[ord("0"):ord("9") + 1] = ord("0")


def symbols(text: str) -> np.ndarray:
    """A symbol for each code point."""
    return SYMBOL[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), ASCII)]


class Tagger:
    def __init__(self, labels: int, hidden: int = 8, seed: int = 5):
        rng = np.random.default_rng(seed)

        def drawn(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.3).astype(np.float32)

        self.hidden, self.labels = hidden, labels
        # Columns of the gates: input, forget, output, candidate. The forget gates start open.
        self.weights = {"symbol": drawn(2 * (PAD + 1), 4 * hidden), "state": drawn(2, hidden, 4 * hidden),
                        "label": drawn(2, hidden, labels), "bias": np.zeros(labels, np.float32), "move": drawn(labels, labels)}
        self.weights["symbol"][:, hidden:2 * hidden] += 1
        # A sigmoid is a stretched hyperbolic tangent, so one call serves all gates.
        self.half = np.repeat(np.float32([0.5, 1]), [3 * hidden, hidden])

    def run(self, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list[tuple]]:
        """Label scores of ``windows[time, window]``, and the states of every step if they are to be kept."""
        steps, count = windows.shape
        h = self.hidden
        inputs = np.concatenate([windows, windows[::-1].astype(np.int32) + PAD + 1], axis=1)
        out = np.zeros((2, count, h), np.float32)
        cell, scores, kept = out, np.empty((2, steps, count, self.labels), np.float32), []
        by_symbol, by_state = self.weights["symbol"] * self.half, self.weights["state"] * self.half
        for step in range(steps):
            gates = by_symbol[inputs[step]].reshape(2, count, 4 * h)
            gates += out @ by_state
            np.tanh(gates, out=gates)
            gates[..., :3 * h] *= 0.5
            gates[..., :3 * h] += 0.5
            before, last = cell, out
            cell = gates[..., h:2 * h] * cell + gates[..., :h] * gates[..., 3 * h:]
            shown = np.tanh(cell)
            out = gates[..., 2 * h:3 * h] * shown
            scores[0, step], scores[1, steps - 1 - step] = out @ self.weights["label"]
            if keep:
                kept.append((inputs[step], gates, before, last, shown, out))
        return scores[0] + scores[1] + self.weights["bias"], kept

    def gradients(self, windows: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the negative log likelihood of the labels ``truth[time, window]``."""
        scores, kept = self.run(windows, keep=True)
        steps, count = windows.shape
        move, h = self.weights["move"].astype(np.float64), self.hidden
        forward, backward = np.array(scores, np.float64), np.zeros(scores.shape)
        for t in range(1, steps):
            forward[t] += np.logaddexp.reduce(forward[t - 1][:, :, None] + move, axis=1)
        for t in range(steps - 2, -1, -1):
            backward[t] = np.logaddexp.reduce(move + (scores[t + 1] + backward[t + 1])[:, None], axis=2)
        total = np.logaddexp.reduce(forward[-1], axis=1)
        wrong = np.exp(forward + backward - total[:, None])
        np.put_along_axis(wrong, truth[..., None], np.take_along_axis(wrong, truth[..., None], 2) - 1, 2)
        moved = np.exp(forward[:-1, :, :, None] + move + (scores[1:] + backward[1:])[:, :, None] - total[:, None, None]).sum((0, 1))
        np.subtract.at(moved, (truth[:-1], truth[1:]), 1)
        wrong = wrong.astype(np.float32)

        found = {name: np.zeros_like(value) for name, value in self.weights.items()}
        found["move"], found["bias"] = moved, wrong.sum((0, 1))
        to_out, to_cell = np.zeros((2, count, h), np.float32), np.zeros((2, count, h), np.float32)
        for step in range(steps - 1, -1, -1):
            inputs, gates, before, last, shown, out = kept[step]
            error = np.stack([wrong[step], wrong[steps - 1 - step]])
            found["label"] += out.transpose(0, 2, 1) @ error
            to_out = to_out + error @ self.weights["label"].transpose(0, 2, 1)
            entry, forget, exit_, candidate = (gates[..., i * h:(i + 1) * h] for i in range(4))
            to_cell = to_cell + to_out * exit_ * (1 - shown ** 2)
            change = np.concatenate([to_cell * candidate * entry * (1 - entry), to_cell * before * forget * (1 - forget),
                                     to_out * shown * exit_ * (1 - exit_), to_cell * entry * (1 - candidate ** 2)], axis=2)
            np.add.at(found["symbol"], inputs, change.reshape(2 * count, 4 * h))
            found["state"] += last.transpose(0, 2, 1) @ change
            to_out, to_cell = change @ self.weights["state"].transpose(0, 2, 1), to_cell * forget
        return {name: value / count for name, value in found.items()}

    def fit(self, windows: np.ndarray, truth: np.ndarray, steps: int, batch: int = 64, rate: float = 0.01, seed: int = 6) -> None:
        """Adam on random batches; the rate falls to nothing at the end."""
        rng = np.random.default_rng(seed)
        mean, square = ({name: np.zeros(value.shape) for name, value in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, windows.shape[1], batch)
            for name, slope in self.gradients(windows[:, chosen], truth[:, chosen]).items():
                slope = np.clip(slope, -5, 5)
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope ** 2 - square[name])
                size = rate * (1 - step / (steps + 1)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
                self.weights[name] -= (size * mean[name] / (1 - 0.9 ** step)).astype(np.float32)

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The most likely labels of each window.

        A label other than plain changes at most two moves. Where the scores of
        all such labels lie further below plain than two moves can make up
        for, the whole window is plain and needs no search.
        """
        scores, _ = self.run(windows)
        labels, move = np.zeros(windows.shape, np.uint8), self.weights["move"]
        gain = (scores[..., 1:].max(axis=2) - scores[..., 0]).max(axis=0)
        open_ = np.flatnonzero(gain + 2 * (move.max() - move[0, 0]) > 0)
        if len(open_):
            scores = scores[:, open_]
            best, back = scores[0], []
            for score in scores[1:]:
                ways = best[:, :, None] + move
                back.append(ways.argmax(axis=1))
                best = ways.max(axis=1) + score
            path = [best.argmax(axis=1)]
            for way in reversed(back):
                path.append(way[np.arange(len(open_)), path[-1]])
            labels[:, open_] = path[::-1]
        return labels
