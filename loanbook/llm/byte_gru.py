"""A small bidirectional recurrent network that labels every byte of a text.

Two layers of gated recurrent units read the bytes, one from either end.  At
each byte their states together give the probabilities of the labels.  Plain
NumPy, over many sequences at once; training is backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNITS = 8

# Sequences go through the network in pieces of up to so many bytes, so many at a time.
PIECE, TOGETHER = 128, 1024


def _squash(x: np.ndarray) -> np.ndarray:
    """From -1 to 1 like the hyperbolic tangent, at a fraction of its time."""
    size = np.abs(x)
    size += 1
    return np.divide(x, size, out=size)


def _slope(squashed: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(squashed))


@dataclass
class Layer:
    """Inputs by byte (256 x 3 units) and recurrent weights (3 units x units).

    The three parts are update gate, reset gate and candidate state.
    """

    inputs: np.ndarray
    weights: np.ndarray

    def run(self, steps: np.ndarray, reading: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States before the first step and after each one (time x units x sequences).

        ``steps`` has bytes (time x sequences); at each step the first
        ``reading`` sequences have one.
        """
        n = self.weights.shape[1]
        states, saved = np.zeros((len(steps) + 1, n, steps.shape[1]), np.float32), []
        for t, (step, k) in enumerate(zip(steps, reading, strict=True)):
            h, x = states[t, :, :k], self.inputs[step[:k]].T
            u = self.weights @ h
            gates, inner = u[: 2 * n], u[2 * n :]
            gates += x[: 2 * n]
            gates = _squash(gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:n], gates[n:]
            new = reset * inner
            new += x[2 * n :]
            new = _squash(new)
            if keep:
                saved.append((update, reset, inner, new))
            after = np.subtract(h, new, out=states[t + 1, :, :k])
            after *= update
            after += new
        return states, saved

    def gradients(self, steps: np.ndarray, states: np.ndarray, saved: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Of all parameters, given the loss's gradient by state after each step."""
        by_weight, back = np.zeros_like(self.weights), np.zeros_like(wanted[0])
        by_step = np.empty((*steps.shape, len(self.weights)), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            h, (update, reset, inner, new) = states[t], saved[t]
            d = wanted[t] + back
            d_new = d * (1 - update) * _slope(new)
            d_update = d * (h - new) * _slope(2 * update - 1) / 2
            d_reset = d_new * inner * _slope(2 * reset - 1) / 2
            by_step[t] = np.vstack([d_update, d_reset, d_new]).T
            d_u = np.vstack([d_update, d_reset, d_new * reset])
            by_weight += d_u @ h.T
            back = d * update + self.weights.T @ d_u
        order = np.argsort(steps, axis=None, kind="stable")
        seen, first = np.unique(steps.ravel()[order], return_index=True)
        by_input = np.zeros_like(self.inputs)
        by_input[seen] = np.add.reduceat(by_step.reshape(len(order), -1)[order], first)
        return [by_input, by_weight]


@dataclass
class Labeller:
    labels: list[str]
    forward: Layer
    backward: Layer
    output: np.ndarray  # labels x both layers' units and a constant

    def parameters(self) -> list[np.ndarray]:
        return [self.forward.inputs, self.forward.weights, self.backward.inputs, self.backward.weights, self.output]

    def probabilities(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Of each label at each byte (time x labels x sequences), from both layers' states there."""
        n = ahead.shape[1]
        scores = self.output[:, :n] @ ahead
        scores += self.output[:, n:-1] @ behind
        scores += self.output[:, -1:]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def pooled(self, raw: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean label probabilities over all bytes of each text.

        ``first`` has the offset of each text in ``raw``, and its end.
        """
        sizes = np.diff(first)
        pieces = -(-sizes // PIECE)
        of = np.repeat(np.arange(len(sizes)), pieces)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = first[of] + nth * PIECE
        size = np.minimum(first[of + 1] - start, PIECE)
        out = np.zeros((len(sizes), len(self.labels)))
        # Longest first, so that those with a byte at some place are the first ones.
        order = np.argsort(-size, kind="stable")
        for low in range(0, len(order), TOGETHER):
            part = order[low : low + TOGETHER]
            s, n = start[part], size[part]
            time = np.arange(n[0])[:, None]
            inside = time < n
            steps, reading = raw[np.where(inside, s + time, s)], inside.sum(axis=1)
            ahead, _ = self.forward.run(steps, reading)
            behind, _ = self.backward.run(steps[::-1], reading[::-1])
            chances = self.probabilities(ahead[1:], behind[:0:-1])
            np.add.at(out, of[part], np.einsum("tls,ts->sl", chances, inside.astype(np.float32)))
        return out / np.maximum(sizes, 1)[:, None]


def train(texts: list[bytes], labels: list[str], steps: int = 500, length: int = 64, batch: int = 128, rate: float = 0.01, seed: int = 7) -> Labeller:
    """A labeller for texts of ``length`` bytes or more, all bytes of a text having its label.

    Adam on random pieces of the texts; the same input gives the same result.
    """
    dice = np.random.default_rng(seed)
    names = sorted(set(labels))
    target = np.array([names.index(x) for x in labels])
    draw = lambda *shape: dice.normal(0, 0.25, shape).astype(np.float32)
    layers = [Layer(draw(256, 3 * UNITS), draw(3 * UNITS, UNITS)) for _ in range(2)]
    model = Labeller(names, *layers, draw(len(names), 2 * UNITS + 1))
    parameters = model.parameters()
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    raw, first = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(t) for t in texts])
    room, all_read = np.diff(first) - length, np.full(length, batch)
    for step in range(1, steps + 1):
        chosen = dice.integers(0, len(texts), batch)
        start = first[chosen] + dice.integers(0, room[chosen] + 1)
        piece = raw[start + np.arange(length)[:, None]]
        ahead, saved = model.forward.run(piece, all_read, keep=True)
        behind, saved_back = model.backward.run(piece[::-1], all_read, keep=True)
        wrong = model.probabilities(ahead[1:], behind[:0:-1])
        wrong[:, target[chosen], np.arange(batch)] -= 1
        wrong /= length * batch
        by_state = model.output[:, :-1].T @ wrong
        gradients = [
            *model.forward.gradients(piece, ahead, saved, by_state[:, :UNITS]),
            *model.backward.gradients(piece[::-1], behind, saved_back, by_state[::-1, UNITS:]),
            np.hstack([np.einsum("tls,tus->lu", wrong, x, optimize=True) for x in (ahead[1:], behind[:0:-1])] + [wrong.sum(axis=(0, 2))[:, None]]),
        ]
        speed = rate * min(1, 2 * (1 - step / (steps + 1)))
        for p, g, m, s in zip(parameters, gradients, means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= (speed * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model
