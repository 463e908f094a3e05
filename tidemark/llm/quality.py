"""Text quality without labelled data.

Several simple labellers vote good, bad or nothing on each text. Expectation-
maximisation estimates how far each can be trusted, from how often every
combination of votes occurs in the whole corpus. The resulting beliefs then
teach a linear scorer over hashed features, which also judges texts that no labeller does.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import WHITE_SPACE, hash_words, with_scores

GOOD, BAD, NONE = 1, 0, 2
LABELLERS = ("letter case", "symbols", "symbols for each word", "repeated words", "distinct words", "sentence ends", "word length", "length")
WORD_BITS = 14
_KINDS = np.full(256, 6, np.int64)
_KINDS[[9, 32]] = 0
_KINDS[[10, 13]] = 1
_KINDS[ord("a"):ord("z") + 1] = 2
_KINDS[0x80:] = 2
_KINDS[ord("A"):ord("Z") + 1] = 3
_KINDS[ord("0"):ord("9") + 1] = 4
_KINDS[[ord(c) for c in ".,;:?'\"()-"]] = 5
KINDS = 7
WINDOW = 200


def distinct_share(words: np.ndarray) -> float:
    """The share of distinct words in windows of 200 words, averaged over the whole text by their length."""
    whole = len(words) // WINDOW * WINDOW
    full = np.sort(words[:whole].reshape(-1, WINDOW), axis=1)
    return (len(full) + np.count_nonzero(full[:, 1:] != full[:, :-1]) + len(np.unique(words[whole:]))) / len(words)


@dataclass(frozen=True)
class TextShape:
    """Character kinds and word hashes of one text."""

    kinds: np.ndarray
    words: np.ndarray

    def votes(self) -> list[int]:
        """One vote by each labeller."""
        counts = np.bincount(self.kinds, minlength=KINDS)
        letters, n = counts[2] + counts[3], len(self.words)
        if not letters or not n:
            return [BAD] * len(LABELLERS)
        capital, symbols = counts[3] / letters, counts[6] / len(self.kinds)
        again = np.mean(self.words[1:] == self.words[:-1]) if n > 1 else 0.0
        distinct = distinct_share(self.words)
        ends, length = counts[5] / n, letters / n
        return [
            BAD if capital > 0.3 else GOOD if capital < 0.12 else NONE,
            BAD if symbols > 0.02 else GOOD if symbols < 0.004 else NONE,
            BAD if counts[6] > 0.1 * n else GOOD if counts[6] < 0.02 * n else NONE,
            BAD if again > 0.08 else GOOD if again < 0.03 else NONE,
            NONE if n < 40 else BAD if distinct < 0.35 else GOOD if distinct > 0.5 else NONE,
            NONE if n < 10 else BAD if not 0.02 < ends < 1 else GOOD,
            BAD if not 2 < length < 15 else GOOD if 3 < length < 10 else NONE,
            NONE if n < 20 else GOOD,
        ]

    def features(self) -> np.ndarray:
        """Counts of character-kind runs of four, hashed words and repeated words, on a log scale and of length 1."""
        k = self.kinds
        runs = ((k[:-3] * KINDS + k[1:-2]) * KINDS + k[2:-1]) * KINDS + k[3:] if len(k) > 3 else k[:0]
        words = (self.words >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        counts = np.concatenate([np.bincount(runs, minlength=KINDS ** 4), np.bincount(words, minlength=1 << WORD_BITS),
                                 [np.count_nonzero(self.words[1:] == self.words[:-1]), 1]])
        values = np.log1p(counts)
        return (values / np.sqrt(values @ values)).astype(np.float32)


def shapes(texts: list[bytes | None]) -> list[TextShape]:
    hashes, bounds = hash_words(texts, WHITE_SPACE)
    return [TextShape(_KINDS[np.frombuffer(t or b"", np.uint8)], hashes[a:b])
            for t, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True)]


def trust(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The belief that a text is good, for each combination of votes.

    ``patterns`` has a row of votes for each combination, and ``counts`` says how
    often it occurs. Starts from the majority and alternates between the
    labellers' accuracies and the beliefs. A labeller that doesn't
    vote says nothing, and neither label is likelier from the start.
    """
    good, bad = (patterns == GOOD).sum(axis=1), (patterns == BAD).sum(axis=1)
    belief = (good + 1.0) / (good + bad + 2.0)
    votes = np.stack([patterns == v for v in (BAD, GOOD)])
    for _ in range(rounds):
        logs = []
        for share in (1 - belief, belief):
            weight = share * counts
            odds = (votes * weight[:, None]).sum(axis=1) + 0.5
            odds /= odds.sum(axis=0)
            logs.append((votes * np.log(odds)[:, None]).sum(axis=(0, 2)))
        belief = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return belief


def fit_quality_model(docs: DataFrame, sample: int = 4000, epochs: int = 20) -> np.ndarray:
    """Weights of the linear scorer.

    The votes of all ``docs`` set the beliefs. The scorer is fitted on at most
    ``sample`` documents, half of them likely good and half likely bad, chosen by a hash of ``doc_id``.
    """

    def vote(texts: list[bytes | None]) -> list[pa.Array]:
        return [pa.array(["".join(map(str, s.votes())) for s in shapes(texts)], pa.string())]

    voted = with_scores(docs, vote, "votes string", ["doc_id"])
    rows = voted.groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").collect()
    weights = np.zeros(KINDS ** 4 + (1 << WORD_BITS) + 2, np.float32)
    if not rows:
        return weights
    beliefs = trust(np.array([[int(v) for v in r.votes] for r in rows]), np.array([r.n for r in rows], float))
    known = docs.sparkSession.createDataFrame(
        [(r.votes, float(b)) for r, b in zip(rows, beliefs, strict=True)], "votes string, belief double")
    judged = voted.where("doc_id is not null").join(F.broadcast(known), "votes")
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = (judged.where("belief >= 0.5").orderBy(*order).limit(sample // 2)
              .unionByName(judged.where("belief < 0.5").orderBy(*order).limit(sample // 2)).select("doc_id", "belief"))

    def describe(texts: list[bytes | None]) -> list[pa.Array]:
        features = [s.features() for s in shapes(texts)]
        present = [np.flatnonzero(f).astype(np.int32) for f in features]
        return [pa.array([i.tobytes() for i in present], pa.binary()),
                pa.array([f[i].tobytes() for f, i in zip(features, present, strict=True)], pa.binary())]

    taught = with_scores(docs.join(F.broadcast(chosen), "doc_id"), describe, "places binary, features binary",
                         ["doc_id", "belief"])
    found = taught.orderBy(*order).collect()
    features = [(np.frombuffer(r.places, np.int32), np.frombuffer(r.features, np.float32)) for r in found]
    targets = np.array([r.belief for r in found], np.float32)
    balance = np.where(targets >= 0.5, 0.5 / max((targets >= 0.5).mean(), 1e-3), 0.5 / max((targets < 0.5).mean(), 1e-3))
    draws = np.random.default_rng(17)
    for epoch in range(epochs):
        for batch in np.array_split(draws.permutation(len(found)), len(found) // 32 + 1):
            if len(batch):
                x = np.zeros((len(batch), len(weights)), np.float32)
                for row, k in zip(x, batch, strict=True):
                    row[features[k][0]] = features[k][1]
                error = (1 / (1 + np.exp(-(x @ weights))) - targets[batch]) * balance[batch]
                weights -= (20 / (1 + epoch) * (x.T @ error) / len(batch)).astype(np.float32)
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``good`` (from 0.5 on), from the whole texts.

    Null, empty and letterless texts score 0.
    """

    def score(texts: list[bytes | None]) -> list[pa.Array]:
        found = np.array([1 / (1 + np.exp(-float(s.features() @ weights))) if (s.kinds == 2).any() or (s.kinds == 3).any()
                          else 0.0 for s in shapes(texts)])
        return [pa.array(found, pa.float64()), pa.array(found >= 0.5)]

    return with_scores(docs, score, "score double, good boolean", keep)
