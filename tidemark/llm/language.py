"""Language identification from character n-grams.

A sparse multinomial logistic regression reads the TF-IDF weights of hashed
character n-grams. It is trained by follow-the-regularised-leader with an
elastic-net penalty, and a temperature calibrates its probabilities.

Document frequencies cover every learnable text. The regression itself is
fitted on a bounded number of documents for each language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.relational import first_k_per_group

from .words import text_blocks, with_scores

UNDETERMINED = "und"
SIZE_BITS = 15
LONGEST_GRAM = 3
PIECE = 1 << 20
_LETTER = re.compile(r"[^\W\d_]")
_FACTORS = np.array([0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)


def gram_counts(text: str) -> np.ndarray:
    """Counts of hashed character n-grams, 1 to 3 characters long, over the whole text.

    Case does not matter, and anything but letters counts as a space.
    """
    counts = np.zeros(1 << SIZE_BITS, np.int64)
    for at in range(0, len(text), PIECE):
        piece = text[at:at + PIECE + LONGEST_GRAM - 1].lower()
        points = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        points = np.where((points >= 97) & (points <= 122) | (points >= 0xAA), points, np.uint32(32))
        hashed = np.zeros(len(points), np.uint32)
        for n in range(LONGEST_GRAM):
            if len(points) <= n:
                break
            hashed = hashed[:len(points) - n] + (points[n:] + np.uint32(n)) * _FACTORS[n]
            spread = hashed ^ (hashed >> np.uint32(15))
            counts += np.bincount((spread * np.uint32(0x9E3779B1)) >> np.uint32(32 - SIZE_BITS),
                                  minlength=len(counts))
    return counts


def _present(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the n-grams that occur, and their counts."""
    places = np.flatnonzero(counts)
    return places, counts[places]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their weights by hashed n-gram, inverse document frequencies and the temperature.

    Texts that score below ``least_score`` are likely in none of the languages.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def features(self, present: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = np.log1p(counts) * self.idf[present]
        return present, values / max(float(np.sqrt(values @ values)), 1e-12)

    def probabilities(self, text: str) -> np.ndarray:
        present, values = self.features(*_present(gram_counts(text)))
        return softmax(self.weights[:, present] @ values / self.temperature)

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        words = (text or b"").decode()
        if not self.languages or not any(m[0].isalpha() for m in _LETTER.finditer(words)):
            return UNDETERMINED, 0.0
        chances = self.probabilities(words)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, rate: float = 1.0,
          l1: float = 0.02, l2: float = 0.01, epochs: int = 4) -> np.ndarray:
    """Weights by follow-the-regularised-leader: one update for each example and epoch."""
    sums, squares = (np.zeros((classes, 1 << SIZE_BITS)) for _ in range(2))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            present, values, label = examples[k]
            z, n = sums[:, present], squares[:, present]
            w = weights(z, n)
            error = softmax(w @ values)
            error[label] -= 1
            slope = error[:, None] * values
            grown = n + slope * slope
            sums[:, present] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[:, present] = grown
    return weights(sums, squares)


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the held-back labels are likeliest."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.02, 5, 120)
    losses = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def lowest_score(chances: np.ndarray) -> float:
    """The score that parts texts in a known language from others, given the probabilities of held-back documents.

    Texts in no known language score little above an even chance. In log-odds, the bound lies a
    quarter of the way from there to the score that 99 of 100 held-back documents reach, as short
    texts score low too. With no such documents, or a single language, nothing falls below it.
    """
    if not len(chances) or chances.shape[1] < 2:
        return 0.0
    scores = np.clip([1 / chances.shape[1], np.quantile(chances.max(axis=1), 0.01)], 0, 1 - 1e-12)
    even, reached = np.log(scores / (1 - scores))
    return float(1 / (1 + np.exp(-(even + (reached - even) / 4))))


def _document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((1 << SIZE_BITS) + 1, np.int64)
        for _, texts in text_blocks(batches):
            for text in texts:
                found[:-1] += gram_counts((text or b"").decode()) > 0
                found[-1] += 1
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["gram", "n"])

    rows = docs.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    table = np.zeros((1 << SIZE_BITS) + 1, np.int64)
    for gram, n in rows.collect():
        table[gram] = n
    return table[:-1], int(table[-1])


def _sample(docs: DataFrame, for_each: int) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Language, places of n-grams and their counts of the documents to learn from."""
    chosen = first_k_per_group(docs.select("doc_id", "lang"), ["lang"], [F.xxhash64("doc_id"), "doc_id"], for_each)

    def counts(texts: list[bytes | None]) -> list[pa.Array]:
        found = [_present(gram_counts((t or b"").decode())) for t in texts]
        return [pa.array([f[k].astype(np.int32).tobytes() for f in found], pa.binary()) for k in (0, 1)]

    rows = with_scores(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"), counts,
                       "places binary, counts binary", ["doc_id", "lang"])
    for r in rows.orderBy("lang", "doc_id").toLocalIterator():
        yield r.lang, np.frombuffer(r.places, np.int32), np.frombuffer(r.counts, np.int32)


def fit_language_model(docs: DataFrame, for_each: int = 400) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; rows without either teach nothing.

    Document frequencies come from all these texts, the weights from at most
    ``for_each`` documents of each language, chosen by a hash of ``doc_id``. A
    fifth of them sets the temperature and the least score. The number of languages is taken to be small.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    frequencies, total = _document_frequencies(known)
    idf = np.log((1 + total) / (1 + frequencies)) + 1
    empty = LanguageModel((), np.zeros((0, len(idf))), idf)
    labels, examples = [], []
    for lang, places, counts in _sample(known, for_each):
        labels.append(lang)
        examples.append(empty.features(places, counts))
    languages = tuple(sorted(set(labels)))
    if not languages:
        return empty
    rows = [(*x, languages.index(lang)) for x, lang in zip(examples, labels, strict=True)]
    held = rows[::5] if len(rows) >= 10 * len(languages) else []
    weights = train([r for k, r in enumerate(rows) if not held or k % 5], len(languages))
    logits = np.array([weights[:, i] @ v for i, v, _ in held]).reshape(-1, len(languages))
    temperature = best_temperature(logits, np.array([r[2] for r in held], int))
    return LanguageModel(languages, weights.astype(np.float32), idf.astype(np.float32), temperature,
                         lowest_score(softmax(logits / temperature)) if held else 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, read off the whole texts alone.

    A null text or one without letters is ``und`` with score 0; so is every
    text if the model learned from no document. ``keep`` lists the columns to return.
    """

    def predict(texts: list[bytes | None]) -> list[pa.Array]:
        found = [model.predict(t) for t in texts]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return with_scores(docs, predict, "lang_pred string, score double", keep)
