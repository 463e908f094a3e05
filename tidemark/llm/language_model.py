"""Document scores from a masked language model that looks both ways.

A small network predicts every word of a text from the two words before it and
the two after it. A document's score is the sum of the log-probabilities of its
words, each given its surroundings.

Words are hashed to buckets, and each bucket has an embedding of its own. The
network finds the word by a walk down a binary tree in which frequent words lie
near the top. At each fork it weighs the surroundings against how often the
corpus takes either side, so that it starts from the plain word frequencies. All
tasks train on their own part of the corpus in numpy, and what they learned is
averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import PUNCTUATION, hash_words, text_blocks, with_scores

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
WIDTH = 16
OFFSETS = (-2, -1, 1, 2)
REACH = 2
AT_ONCE = 1 << 12
PART = 1 << 12
#: So many forks next to the root are weighed for all words at once, by matrix products.
TRUNK = 64
#: Slopes of a row that was used up to so many times are added for all such rows at once.
FEW = 8


def word_buckets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = hash_words(texts, PUNCTUATION)
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), bounds


def surroundings(buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The words around each word; beyond a text's ends stands the number of no word."""
    counts = np.diff(bounds)
    own = np.repeat(np.arange(len(counts)), counts)
    places = np.arange(len(buckets)) + REACH * (own + 1)
    padded = np.full(len(buckets) + REACH * (len(counts) + 1), BUCKETS)
    padded[places] = buckets
    return np.stack([padded[places + o] for o in OFFSETS], axis=1)


@dataclass(frozen=True)
class Trunk:
    """The forks next to the root, and the few ways through them.

    ``way`` is the way of each bucket, and ``below`` the number of forks between the bucket and the trunk. Each way has
    a row of forks, numbered from 0, of the sides taken there and of how far the corpus leans to these sides. Shorter
    ways are filled up with the number after the last fork and the side 0. ``passes`` has a 1 where a way passes a fork.
    """

    way: np.ndarray
    below: np.ndarray
    forks: np.ndarray
    sides: np.ndarray
    leaning: np.ndarray
    passes: np.ndarray


@dataclass(frozen=True)
class WordTree:
    """A Huffman tree of the word buckets: the fork above each bucket and fork, and the side on which it hangs.

    ``prior`` has the log-odds of the right side at each fork, by the counts of the corpus.
    """

    above: np.ndarray
    side: np.ndarray
    prior: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> WordTree:
        smooth = counts + 0.5
        n, order = len(smooth), np.argsort(smooth, kind="stable")
        leaves, sums = [*smooth[order].tolist(), np.inf], []
        names = order.tolist()
        above, side, prior = np.full(2 * n - 1, n - 1, np.int32), np.ones(2 * n - 1, np.float32), np.zeros(n - 1, np.float32)
        leaf = fork = 0
        for k in range(n - 1):
            pair = []
            for _ in range(2):
                if fork >= len(sums) or leaves[leaf] <= sums[fork]:
                    pair.append((names[leaf], leaves[leaf]))
                    leaf += 1
                else:
                    pair.append((n + fork, sums[fork]))
                    fork += 1
            (left, less), (right, more) = pair
            above[left] = above[right] = k
            side[left] = -1
            prior[k] = np.log(more / less)
            sums.append(less + more)
        return cls(above, side, prior)

    @property
    def trunk(self) -> int:
        """The first of the forks next to the root. Forks are numbered by rising frequency, so these are on most paths."""
        return max(0, len(self.prior) - TRUNK)

    @cached_property
    def ways(self) -> Trunk:
        n = len(self.prior) + 1
        at, below = np.arange(n), np.zeros(n, np.int8)
        low = np.flatnonzero(self.above[at] < self.trunk)
        while len(low):
            at[low] = self.above[at[low]] + n
            below[low] += 1
            low = low[self.above[at[low]] < self.trunk]
        at, way = np.unique(at, return_inverse=True)
        forks, sides, leaning = [], [], []
        while (at < 2 * n - 2).any():
            fork = self.above[at]
            forks.append(fork - self.trunk)
            sides.append(np.where(fork < n - 1, self.side[at], 0))
            leaning.append(sides[-1] * np.append(self.prior, np.float32(0))[fork])
            at = np.minimum(fork + n, 2 * n - 2)
        forks = np.stack(forks, axis=1)
        passes = (forks[:, :, None] == np.arange(n - 1 - self.trunk)).sum(axis=1)
        return Trunk(way, below, forks.astype(np.int64), np.stack(sides, axis=1), np.stack(leaning, axis=1), passes)

    def longest_first(self, buckets: np.ndarray) -> np.ndarray:
        """The order of these words by falling length of their paths up to the trunk."""
        return np.argsort(-self.ways.below[buckets], kind="stable")

    def walks(self, buckets: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
        """The steps of some words up to the trunk: how many words take each step, and the forks and sides.

        The words come longest path first, so those that take a step are always the first ones.
        """
        takers = (len(buckets) - np.cumsum(np.bincount(self.ways.below[buckets])))[:-1].tolist()
        at, forks, sides = buckets, [self.above[:0]], [self.side[:0]]
        for n in takers:
            forks.append(self.above[at[:n]])
            sides.append(self.side[at[:n]])
            at = forks[-1] + (len(self.prior) + 1)
        return takers, np.concatenate(forks), np.concatenate(sides)


#: Rows of the weights: an embedding of each bucket and of no word, a vector for each fork, and the hidden layer.
FORKS = BUCKETS + 1
LAYER = FORKS + BUCKETS - 1
ROWS = LAYER + len(OFFSETS) * WIDTH + 1


def _steps(takers: list[int]) -> Iterator[tuple[int, slice]]:
    """For each step, how many words take it and its place among the steps of all words.

    Steps are worked off one by one, so that their vectors stay in the processor's cache.
    """
    at = 0
    for n in takers:
        yield n, slice(at, at + n)
        at += n


def _row_sums(rows: np.ndarray, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct row numbers in ``rows``, how often each is there, and the sum of its slopes."""
    keys = np.sort((rows.astype(np.int64) << 32) + np.arange(len(rows)))
    rows, order = keys >> 32, keys & 0xFFFFFFFF
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    times = np.append(first[1:], len(rows)) - first
    most_first = np.argsort(-np.minimum(times, FEW + 1).astype(np.int8), kind="stable")
    first, times = first[most_first], times[most_first]
    sums = slopes.take(order[first], axis=0)
    more = np.searchsorted(-np.minimum(times, FEW + 1), -np.arange(FEW + 1)).tolist()
    many = more[FEW]
    if many:
        starts = np.cumsum(times[:many]) - times[:many]
        places = np.repeat(first[:many] - starts, times[:many]) + np.arange(times[:many].sum())
        sums[:many] = np.add.reduceat(slopes.take(order[places], axis=0), starts, axis=0)
    for k in range(1, FEW):
        sums[many:more[k]] += slopes.take(order[first[many:more[k]] + k], axis=0)
    return rows[first], times, sums


@dataclass
class WindowNetwork:
    """Predicts words from those around them. All weights are rows of one table."""

    tree: WordTree
    weights: np.ndarray

    @classmethod
    def first(cls, tree: WordTree) -> WindowNetwork:
        draws = np.random.default_rng(23)
        weights = np.zeros((ROWS, WIDTH), np.float32)
        weights[:FORKS] = draws.normal(0, 0.5, (FORKS, WIDTH))
        weights[LAYER:-1] = draws.normal(0, 0.5, (len(OFFSETS) * WIDTH, WIDTH))
        return cls(tree, weights)

    def _hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen = self.weights.take(around.ravel(), axis=0).reshape(len(around), -1)
        return seen, np.tanh(seen @ self.weights[LAYER:-1] + self.weights[-1])

    @property
    def _trunk(self) -> np.ndarray:
        """Vectors of the forks in the trunk, and zeros for no fork."""
        return np.concatenate([self.weights[FORKS + self.tree.trunk:LAYER], np.zeros((1, WIDTH), np.float32)])

    def _trunk_odds(self, buckets: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The forks that each word passes in the trunk, as places in a table of words by forks, its sides there and their log-odds."""
        odds, trunk = hidden @ self._trunk.T, self.tree.ways
        ways = trunk.way[buckets]
        places, sides = trunk.forks.take(ways, axis=0), trunk.sides.take(ways, axis=0)
        places += np.arange(0, odds.size, odds.shape[1])[:, None]
        return places, sides, np.clip(sides * odds.take(places) + trunk.leaning.take(ways, axis=0), -80, 80)

    def log_probabilities(self, buckets: np.ndarray, around: np.ndarray) -> np.ndarray:
        out = np.empty(len(buckets), np.float32)
        for at in range(0, len(buckets), AT_ONCE):
            hidden = self._hidden(around[at:at + AT_ONCE])[1]
            order = self.tree.longest_first(buckets[at:at + AT_ONCE])
            words, hidden = buckets[at + order], hidden.take(order, axis=0)
            _, sides, odds = self._trunk_odds(words, hidden)
            found = -np.einsum("ij,ij->i", np.log(1 + np.exp(-odds)), np.abs(sides))
            takers, forks, sides = self.tree.walks(words)
            odds = self.tree.prior[forks]
            for n, step in _steps(takers):
                odds[step] += np.einsum("ij,ij->i", self.weights.take(forks[step] + FORKS, axis=0), hidden[:n])
            surprise = np.log(1 + np.exp(-np.clip(sides * odds, -80, 80)))
            for n, step in _steps(takers):
                found[:n] -= surprise[step]
            out[at + order] = found
        return out

    def learn(self, buckets: np.ndarray, around: np.ndarray, rate: float, past: np.ndarray, uses: np.ndarray) -> None:
        """One step of gradient descent on a batch of words.

        Rows with large gradients in the ``past`` take smaller steps. ``uses`` counts how often each row was used.
        """
        order = self.tree.longest_first(buckets)
        buckets, around = buckets[order], around[order]
        seen, hidden = self._hidden(around)
        trunk = self._trunk
        places, sides, odds = self._trunk_odds(buckets, hidden)
        error = np.zeros((len(buckets), len(trunk)), np.float32)
        error.reshape(-1)[places.ravel()] = (-sides / (1 + np.exp(odds))).ravel()
        back, trunk_slopes = error @ trunk, (error.T @ hidden)[:-1]
        takers, forks, sides = self.tree.walks(buckets)
        prior, above = self.tree.prior[forks], np.empty((len(forks), WIDTH), np.float32)
        for n, step in _steps(takers):
            vectors = self.weights.take(forks[step] + FORKS, axis=0)
            odds = np.clip(sides[step] * (np.einsum("ij,ij->i", vectors, hidden[:n]) + prior[step]), -80, 80)
            error = (-sides[step] / (1 + np.exp(odds)))[:, None]
            vectors *= error
            back[:n] += vectors
            np.multiply(hidden[:n], error, out=above[step])
        back *= 1 - hidden * hidden
        layer = np.concatenate([seen.T @ back, back.sum(axis=0)[None]])
        words = (back @ self.weights[LAYER:-1].T).reshape(-1, WIDTH)
        for rows, slopes in ((forks + FORKS, above), (around.ravel(), words)):
            if not len(rows):
                continue
            found, times, sums = _row_sums(rows, slopes)
            self._step(found, sums, rate, past)
            uses[found] += times
        ways = self.tree.ways
        self._step(slice(FORKS + self.tree.trunk, LAYER), trunk_slopes, rate, past)
        uses[FORKS + self.tree.trunk:LAYER] += np.bincount(ways.way[buckets], minlength=len(ways.passes)) @ ways.passes
        self._step(slice(LAYER, ROWS), layer, rate, past)
        uses[LAYER:] += len(buckets)

    def _step(self, rows: np.ndarray | slice, slopes: np.ndarray, rate: float, past: np.ndarray) -> None:
        sizes = past[rows] + np.einsum("ij,ij->i", slopes, slopes) / WIDTH
        past[rows] = sizes
        steps = slopes * (-rate / np.sqrt(1 + sizes))[:, None]
        if isinstance(rows, slice):
            self.weights[rows] += steps
        else:
            steps += self.weights.take(rows, axis=0)
            row = np.dtype((np.void, steps.itemsize * WIDTH))
            self.weights.view(row)[:, 0][rows] = steps.view(row)[:, 0]


def _summed(rows: DataFrame, size: int) -> np.ndarray:
    """Vectors of fixed size, stored as ``place`` and ``value``, added up over all tasks."""
    total = np.zeros(size)
    for place, value in rows.groupBy("place").agg(F.sum("value").alias("value")).toLocalIterator():
        total[place] = value
    return total


def _entries(vector: np.ndarray) -> pa.RecordBatch:
    places = np.flatnonzero(vector)
    return pa.RecordBatch.from_arrays([pa.array(places), pa.array(vector[places].astype(np.float64))], ["place", "value"])


def count_words(docs: DataFrame) -> np.ndarray:
    """How often each word bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for _, texts in text_blocks(batches):
            counts += np.bincount(word_buckets(texts)[0], minlength=len(counts))
        yield _entries(counts)

    return _summed(docs.select("text").mapInArrow(count, "place bigint, value double"), BUCKETS)


def _averaged(changes: DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """For each part of the weights, the change of its rows on average over all tasks, by how often each used them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, rows, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = totals.setdefault(part, np.zeros((PART, WIDTH + 1)))
                total[np.frombuffer(rows, np.int32)] += np.frombuffer(sums, np.float32).reshape(-1, WIDTH + 1)
        for part, total in totals.items():
            mean = (total[:, :-1] / np.maximum(total[:, -1:], 1)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([mean.tobytes()], pa.binary())], ["part", "mean"])

    for part, mean in changes.repartition("part").mapInArrow(add, "part bigint, mean binary").toLocalIterator():
        yield part, np.frombuffer(mean, np.float32).reshape(-1, WIDTH)


def fit_language_model(docs: DataFrame, every: int = 2, rounds: int = 2, batch: int = 256,
                       rate: float = 0.2) -> WindowNetwork:
    """Learn from all texts of ``docs``.

    Each round trains on another one of ``every`` shares of the words, so that as many rounds use
    every word once. Batches start at ``batch`` words and grow with what a task has seen. What is
    learned from grows with the corpus; the model's size is fixed.
    """
    network = WindowNetwork.first(WordTree.of(count_words(docs)))
    for turn in range(rounds):
        def train(batches: Iterator[pa.RecordBatch], start=network, turn=turn) -> Iterator[pa.RecordBatch]:
            own = WindowNetwork(start.tree, start.weights.copy())
            past, uses, seen = np.zeros(ROWS, np.float32), np.zeros(ROWS, np.int64), 0
            for _, texts in text_blocks(batches):
                buckets, bounds = word_buckets(texts)
                around = surroundings(buckets, bounds)
                some = np.random.default_rng(turn // every).permutation(len(buckets))[turn % every::every]
                at = 0
                while at < len(some):
                    chosen = some[at:at + min(max(batch, seen // 64), AT_ONCE)]
                    own.learn(buckets[chosen], around[chosen], rate, past, uses)
                    at += len(chosen)
                    seen += len(chosen)
            for part in range(0, ROWS, PART):
                rows = np.flatnonzero(uses[part:part + PART]).astype(np.int32)
                if len(rows):
                    times = uses[part + rows, None].astype(np.float32)
                    sums = np.hstack([(own.weights[part + rows] - start.weights[part + rows]) * times, times])
                    yield pa.RecordBatch.from_arrays([pa.array([part // PART]), pa.array([rows.tobytes()], pa.binary()),
                                                      pa.array([sums.tobytes()], pa.binary())], ["part", "rows", "sums"])

        weights = network.weights.copy()
        for part, mean in _averaged(docs.select("text").mapInArrow(train, "part bigint, rows binary, sums binary")):
            weights[part * PART:(part + 1) * PART] += mean[:ROWS - part * PART]
        network = WindowNetwork(network.tree, weights)
    return network


def score_likelihood(docs: DataFrame, network: WindowNetwork, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``log_probability`` (the sum over all words) and its ``mean_log_probability``.

    A null text or one without words has the sum 0 and no mean.
    """

    def score(texts: list[bytes | None]) -> list[pa.Array]:
        buckets, bounds = word_buckets(texts)
        found = network.log_probabilities(buckets, surroundings(buckets, bounds))
        sums = np.concatenate([[0.0], np.cumsum(found.astype(np.float64))])
        n, total = np.diff(bounds), sums[bounds[1:]] - sums[bounds[:-1]]
        return [pa.array(n), pa.array(total), pa.array(total / np.maximum(n, 1), mask=n == 0)]

    return with_scores(docs, score, "n_words bigint, log_probability double, mean_log_probability double", keep)
