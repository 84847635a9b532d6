"""A small gated recurrent language model in numpy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import isqrt

import numpy as np

TABLES = ("word_update", "word_reset", "word_new")  # a row for each token that is read
END = 0  # number of the end of a text, which also starts the next one
WINDOW = 32  # steps between updates, and between output layers when scoring
STREAMS = 256  # texts read side by side when fitting, at most
SCORED = 1 << 15  # tokens that go through the output layer at once
LARGE = 60  # up to here, sums of exponentials fit into 32 bits
BLOCK = 512  # tokens or rows worked on at once, so that they stay in the processor's cache


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Overwrites `x`."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def softmax(x: np.ndarray, chosen: np.ndarray, small: bool) -> tuple[np.ndarray, np.ndarray]:
    """Replace `x` by its exponentials, up to a factor for each column; return the
    values at `chosen`, one a column, from before and the sum of each column.
    `chosen` counts row by row; `small` tells that no value is beyond LARGE."""
    if not small and (x.max() > LARGE or x.min() < -LARGE):
        x -= x.max(0)
    picked = x.take(chosen)
    np.exp(x, out=x)
    return picked, np.ones(len(x), x.dtype) @ x


class Moments:
    """Running means of the gradients of parameters `p` and of their squares."""

    def __init__(self, p: dict[str, np.ndarray]):
        self.mean, self.square, self.done = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}, 0

    def descend(self, p: dict[str, np.ndarray], gradients: dict[str, np.ndarray], words: np.ndarray, rate: float) -> None:
        """One update of `p` by Adam; of the tables, only the rows of `words` move."""
        self.done += 1
        rate, scale = rate / (1 - 0.9**self.done), 1 / (1 - 0.99**self.done)
        for name, g in gradients.items():
            parts = [words] if name in TABLES else [slice(i, i + BLOCK) for i in range(0, len(g), BLOCK)]
            for at in parts:
                change, mean, square = g[at], self.mean[name][at], self.square[name][at]
                mean *= 0.9
                mean += 0.1 * change
                square *= 0.99
                square += 0.01 * change * change
                if name in TABLES:  # rows picked by number are copies
                    self.mean[name][at], self.square[name][at] = mean, square
                step = np.sqrt(square * scale)
                step += 1e-6
                np.divide(mean, step, out=step)
                step *= rate
                p[name][at] -= step


@dataclass
class RecurrentModel:
    """Predicts the class of the next token, then the token within its class.

    Tokens are numbered by falling frequency and cut into classes of about equal
    weight (`bounds`), so the output costs a class and its members, not the
    vocabulary. The number after the last one stands for all rarer words, a class
    of its own without members. The last column of "classes" and "words" is a bias.
    """

    bounds: list[int]
    hidden: int
    p: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, counts: Sequence[int], hidden: int, classes: int) -> RecurrentModel:
        weight = np.cumsum(np.sqrt(counts))
        edges = np.searchsorted(weight, weight[-1] * np.arange(1, classes) / classes) + 1
        bounds = sorted({0, *edges.tolist(), len(counts)})
        random, n = np.random.default_rng(1), len(counts)
        draw = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        p = {name: np.ascontiguousarray(x) for name, x in zip(TABLES, np.hsplit(draw(n + 1, 3 * hidden), 3))}
        p["update"], p["reset"] = map(np.ascontiguousarray, np.hsplit(draw(hidden, 2 * hidden), 2))
        p["new"] = draw(hidden, hidden)
        p["classes"] = np.column_stack([draw(hidden, len(bounds)).T, np.zeros(len(bounds), np.float32)])
        p["words"] = np.column_stack([draw(n, hidden), np.log(np.array(counts, np.float32) + 1)])
        return cls(bounds, hidden, p)

    def flat(self) -> np.ndarray:
        """All parameters in one row."""
        return np.concatenate([v.ravel() for v in self.p.values()])

    def with_flat(self, row: np.ndarray) -> RecurrentModel:
        """A model like this one with the parameters that `flat` gave."""
        parts = np.split(row.astype(np.float32), np.cumsum([v.size for v in self.p.values()])[:-1])
        return RecurrentModel(self.bounds, self.hidden, {k: x.reshape(v.shape) for (k, v), x in zip(self.p.items(), parts)})

    def step(self, h: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading one token each; an end clears the state before it."""
        p, ends = self.p, np.flatnonzero(tokens == END)
        if len(ends):
            h = h.copy()
            h[ends] = 0
        update, reset, new = (p[name].take(tokens, 0) for name in TABLES)
        update += h @ p["update"]
        reset += h @ p["reset"]
        mixed = sigmoid(reset) * h
        new += mixed @ p["new"]
        np.tanh(new, out=new)
        sigmoid(update)
        after = h - new
        after *= update
        after += new
        return after, (h, update, reset, mixed, new)

    def log_probabilities(self, h: np.ndarray, targets: np.ndarray, gradients: dict | None = None) -> np.ndarray:
        """Natural logarithm of each target's probability (for rare words, of their
        class). With `gradients`, adds those of the loss, and that of h as "h"."""
        classes, words = self.p["classes"], self.p["words"]
        order = np.argsort(targets)
        targets, h = targets[order], np.column_stack([h, np.ones(len(h), h.dtype)]).take(order, 0)
        edges = np.searchsorted(targets, [*self.bounds, len(words) + 1])
        kind, out = np.repeat(np.arange(len(classes)), np.diff(edges)), np.empty(len(h), h.dtype)
        reach = np.abs(h).max(initial=0)
        small_classes, small_words = (np.abs(w).sum(1).max() * reach < LARGE - 1 for w in (classes, words))
        if gradients is not None:
            back, gradients["classes"], gradients["words"] = np.empty_like(h), np.zeros_like(classes), np.zeros_like(words)
        for a in range(0, len(h), BLOCK):
            at = slice(a, a + BLOCK)
            x = classes @ h[at].T
            chosen = kind[at] * x.shape[1] + np.arange(x.shape[1])
            picked, total = softmax(x, chosen, small_classes)
            out[at] = picked - np.log(total)
            if gradients is not None:
                x.reshape(-1)[chosen] -= total
                gradients["classes"] += x @ (h[at] / total[:, None])
                back[at] = x.T @ classes / total[:, None]
        picked, totals, inner = np.zeros_like(out), np.ones_like(out), np.zeros_like(h) if gradients is not None else None
        members = (targets - np.array(self.bounds)[kind]) * np.diff(edges)[kind] + np.arange(len(h)) - edges[kind]
        for low, high, a, b in zip(self.bounds, self.bounds[1:], edges.tolist(), edges[1:].tolist()):
            if a == b or high - low == 1:
                continue
            x = words[low:high] @ h[a:b].T
            picked[a:b], total = softmax(x, members[a:b], small_words)
            totals[a:b] = total
            if gradients is not None:
                x.reshape(-1)[members[a:b]] -= total
                np.matmul(x, h[a:b] / total[:, None], out=gradients["words"][low:high])
                np.matmul(x.T, words[low:high], out=inner[a:b])
        out += picked - np.log(totals)
        if gradients is not None:
            back += inner / totals[:, None]
        logs = np.empty_like(out)
        logs[order] = out
        if gradients is not None:
            gradients["h"] = np.empty((len(h), self.hidden), h.dtype)
            gradients["h"][order] = back[:, :-1]
        return logs

    def fit(self, texts: Sequence[np.ndarray], moments: Moments, rate: float = 0.01) -> None:
        """One pass of truncated backpropagation through time over parallel streams of texts.

        Each text ends with END. The state is carried from window to window;
        gradients stop at a window's start. Updates follow Adam, whose `moments`
        go on from call to call; a word's row in the table moves only in windows
        that have the word."""
        tokens = np.concatenate([np.array([END], np.int32), *texts])
        streams = min(STREAMS, isqrt(len(tokens)) // 8 or 1)
        length = -(-(len(tokens) - 1) // streams)
        begin = np.linspace(0, len(tokens) - 1 - length, streams).astype(int)  # neighbours may overlap by a few tokens
        h = np.zeros((streams, self.hidden), np.float32)
        for start in range(0, length, WINDOW):
            places = begin + np.arange(start, min(start + WINDOW, length))[:, None]
            h, gradients = self.backward(h, tokens[places], tokens[places + 1])
            moments.descend(self.p, gradients, np.unique(tokens[places]), rate)

    def backward(self, h: np.ndarray, inputs: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, dict]:
        k, states, kept = self.hidden, [], []
        for tokens in inputs:
            h, parts = self.step(h, tokens)
            states.append(h)
            kept.append(parts)
        g: dict[str, np.ndarray] = {}
        self.log_probabilities(np.concatenate(states), targets.ravel(), g)
        outer, back = g.pop("h").reshape(*inputs.shape, k), np.zeros_like(h)
        before, update, reset, mixed, new = map(np.stack, zip(*kept))
        by_new, by_update, by_reset = (1 - update) * (1 - new * new), (before - new) * update * (1 - update), before * reset * (1 - reset)
        d_update, d_reset, d_new = (np.empty_like(outer) for _ in TABLES)
        for t in range(len(inputs) - 1, -1, -1):
            back += outer[t]
            np.multiply(back, by_new[t], out=d_new[t])
            d_mixed = d_new[t] @ self.p["new"].T
            np.multiply(back, by_update[t], out=d_update[t])
            np.multiply(d_mixed, by_reset[t], out=d_reset[t])
            back *= update[t]
            back += d_mixed * reset[t]
            back += d_update[t] @ self.p["update"].T
            back += d_reset[t] @ self.p["reset"].T
            back[inputs[t] == END] = 0
        words, place = np.unique(inputs, return_inverse=True)
        for name, table, read, d in zip(("update", "reset", "new"), TABLES, (before, before, mixed), (d_update, d_reset, d_new)):
            d = d.reshape(-1, k)
            g[name], g[table] = read.reshape(-1, k).T @ d, np.zeros_like(self.p[table])
            g[table][words] = np.stack([np.bincount(place.ravel(), column) for column in np.ascontiguousarray(d.T)], 1) / inputs.size
        for name in g.keys() - set(TABLES):
            g[name] /= inputs.size
        return h, g

    def score(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Natural logarithm of each whole text's probability; every text ends with END.

        Texts are read side by side, longest first, and leave when they end. Their
        states are carried from window to window."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order])
        flat, begin = np.concatenate([texts[i] for i in order]), np.cumsum(lengths) - lengths
        h, scores = np.zeros((len(texts), self.hidden), np.float32), np.zeros(len(texts))
        last = np.full(len(texts), END)
        for start in range(0, lengths[0], WINDOW):
            states, targets, rows = [], [], []
            for t in range(start, min(start + WINDOW, lengths[0])):
                n = int(np.searchsorted(-lengths, -t))  # texts longer than t
                h = self.step(h[:n], last[:n])[0]
                last = flat[begin[:n] + t]
                states.append(h)
                targets.append(last)
                rows.append(np.arange(n))
            states, targets = np.concatenate(states), np.concatenate(targets)
            parts = [slice(k, k + SCORED) for k in range(0, len(targets), SCORED)]
            logs = np.concatenate([self.log_probabilities(states[at], targets[at]) for at in parts])
            scores += np.bincount(np.concatenate(rows), logs, len(texts))
        result = np.empty(len(texts))
        result[order] = scores
        return result
