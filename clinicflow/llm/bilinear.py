"""Log-bilinear model of word kinds, trained with noise-contrastive estimation."""

from __future__ import annotations

import numpy as np

#: Earlier words that the next one is predicted from, and numbers that describe a kind.
CONTEXT, WIDTH = 3, 16
BATCH, NOISE, RATE = 2048, 24, 0.1
#: Rows whose scores for all kinds fit a processor's cache.
CACHED = 256
#: Added to all scores, so that small ones do not become subnormal numbers, which are slow.
LIFT = 20


class Bilinear:
    """Scores of the next kind: each earlier kind's vector is weighted by its distance, and the
    sum is multiplied with the vector of each possible next kind."""

    def __init__(self, earlier: np.ndarray, by_distance: np.ndarray, later: np.ndarray,
                 bias: np.ndarray):
        self.parts = [np.asarray(p, np.float32) for p in (earlier, by_distance, later, bias)]

    @staticmethod
    def untrained(frequency: np.ndarray) -> Bilinear:
        """A model that knows only how frequent each kind is."""
        random, n = np.random.default_rng(5), len(frequency)
        return Bilinear(random.normal(0, 0.3, (n, WIDTH)), np.ones((CONTEXT, WIDTH)) / 2,
                        random.normal(0, 0.3, (n, WIDTH)), np.log(frequency))

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts])

    @staticmethod
    def from_flat(values: np.ndarray) -> Bilinear:
        n = (len(values) - CONTEXT * WIDTH) // (2 * WIDTH + 1)
        cuts = np.cumsum([n * WIDTH, CONTEXT * WIDTH, n * WIDTH])
        a, b, c, d = np.split(values, cuts)
        return Bilinear(a.reshape(n, WIDTH), b.reshape(CONTEXT, WIDTH), c.reshape(n, WIDTH), d)

    def predicted(self, before: np.ndarray) -> np.ndarray:
        """The vector that each row of earlier kinds points to."""
        earlier, by_distance = self.parts[:2]
        return sum((earlier * d).take(before[:, c], 0) for c, d in enumerate(by_distance))

    def train(self, before: np.ndarray, kind: np.ndarray, frequency: np.ndarray,
              spread: list[np.ndarray], random: np.random.Generator) -> None:
        """One pass over rows of earlier kinds and the kinds that follow, telling them from
        noise drawn by frequency. ``spread`` holds the squared gradients so far."""
        earlier, by_distance, later, bias = self.parts
        n = len(bias)
        column = np.arange(WIDTH)
        chance = np.log(NOISE * frequency).astype(np.float32)

        def gathered(at: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount((at[:, None] * WIDTH + column).ravel(), values.ravel(),
                               n * WIDTH).reshape(n, WIDTH)

        order = random.permutation(-(-len(kind) // BATCH))
        for i in order:
            b, k = before[i * BATCH:(i + 1) * BATCH], kind[i * BATCH:(i + 1) * BATCH]
            noise = random.choice(n, NOISE, p=frequency)
            h = self.predicted(b)
            aim, others = later.take(k, 0), later[noise]
            margin = bias - chance
            true = 1 / (1 + np.exp(np.einsum("tw,tw->t", h, aim) + margin.take(k)))
            false = -1 / (1 + np.exp(-(h @ others.T + margin[noise])))
            back = (true[:, None] * aim + false @ others).astype(np.float64)
            up_later = gathered(k, true[:, None] * h)
            np.add.at(up_later, noise, false.T @ h)
            by_context = [gathered(b[:, c], back) for c in range(CONTEXT)]
            up_earlier = sum(g * d for g, d in zip(by_context, by_distance, strict=True))
            up_distance = np.stack([(g * earlier).sum(0) for g in by_context])
            up_bias = np.bincount(k, true, n) + np.bincount(noise, false.sum(0), n)
            for part, up, seen in zip(self.parts, (up_earlier, up_distance, up_later, up_bias),
                                      spread, strict=True):
                up = up / len(k)
                seen += up * up
                part += (RATE * up / (np.sqrt(seen) + 1e-4)).astype(np.float32)

    def log10(self, before: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """log10 of each kind's probability among all kinds."""
        earlier, by_distance, later, bias = self.parts
        weights = np.ascontiguousarray(np.column_stack([later, bias + LIFT]).T)
        out = np.empty(len(kind), np.float32)
        ones = np.ones(len(bias), np.float32)
        h = np.ones((CACHED, WIDTH + 1), np.float32)
        scores = np.empty((CACHED, len(bias)), np.float32)
        tables = [earlier * d for d in by_distance]
        row = np.arange(CACHED)
        for i in range(0, len(kind), CACHED):
            b, k = before[i:i + CACHED], kind[i:i + CACHED]
            n = len(k)
            np.sum([t.take(b[:, c], 0) for c, t in enumerate(tables)], 0, out=h[:n, :WIDTH])
            np.matmul(h, weights, out=scores)
            own = scores[row[:n], k]
            np.exp(scores, out=scores)
            out[i:i + n] = own - np.log(scores[:n] @ ones)
        return out / np.float32(np.log(10))


def contexts(kind: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """The ``CONTEXT`` kinds before each position, nearest first. ``first`` gives each position's
    text start; before it stand ``end`` kinds."""
    at = np.arange(len(kind))[:, None] - 1 - np.arange(CONTEXT)
    return np.where(at >= first[:, None], kind[np.maximum(at, 0)], end)
