"""Benchmark passages inside training documents, found through a positional index.

The index stores the postings of every word of the corpus: by segment of some
documents, the sorted words with the places where each occurs. A search looks up
the words of a benchmark window in one segment at a time, starts from the rarest
and intersects the place lists, each shifted by the word's offset. Segments need
no data of each other, so neither indexing nor searching shuffles any text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import saved
from .words import PUNCTUATION, hash_words, text_blocks

SEGMENT_BYTES = 4 << 20
WINDOW = 10
QUERY_ITEMS = 5000
_POSTINGS = ("segment string, doc_ids array<bigint>, lengths array<bigint>, "
             "words binary, ends binary, places binary")
_HITS = "segment string, document int, item_id string, first int, last int"


def _segment(name: str, rows: pa.RecordBatch, texts: list[bytes | None], gap: int) -> pa.RecordBatch:
    hashes, bounds = hash_words(texts, PUNCTUATION)
    lengths = np.diff(bounds)
    places = np.arange(len(hashes), dtype=np.int32) + np.repeat(np.arange(len(texts), dtype=np.int32) * gap, lengths)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    ends = np.append(np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, len(ordered))[:len(ordered)]
    ids = rows.column("doc_id")
    whole = pa.array([0, len(texts)], pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array([name]), pa.ListArray.from_arrays(whole, ids), pa.ListArray.from_arrays(whole, pa.array(lengths)),
        pa.array([ordered[ends - 1].tobytes()]), pa.array([ends.astype(np.int32).tobytes()]),
        pa.array([places[order].tobytes()]),
    ], ["segment", "doc_ids", "lengths", "words", "ends", "places"])


def build_index(docs: DataFrame, gap: int = WINDOW) -> DataFrame:
    """Store the postings of all words of ``docs`` (``doc_id``, ``text``), a row for each segment.

    ``gap`` unused places part two documents, so that no match spans both.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, (rows, texts) in enumerate(text_blocks(batches, limit=SEGMENT_BYTES)):
            yield _segment(f"{TaskContext.get().partitionId()}-{k}", rows, texts, gap)

    return saved(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(index, _POSTINGS),
                 "word-index")


class Segment:
    """The postings of some documents, ready for look-ups."""

    def __init__(self, row: dict, gap: int):
        self.lengths = np.array(row["lengths"], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths + gap)[:-1]]).astype(np.int64)
        self.words = np.frombuffer(row["words"], np.uint64)
        self.ends = np.frombuffer(row["ends"], np.int32)
        self.places = np.frombuffer(row["places"], np.int32)

    def postings(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word the bounds of its places; equal bounds if it doesn't occur."""
        if not len(self.words):
            return np.zeros((2, *words.shape), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        ends = self.ends[at]
        begins = np.where(at > 0, self.ends[at - 1], 0)
        return begins, np.where(self.words[at] == words, ends, begins)

    def phrase(self, begins: np.ndarray, ends: np.ndarray, slack: int = 0) -> np.ndarray:
        """Places where the words with these postings start, one after the other.

        With ``slack``, each word may stand up to so many places from its own.
        """
        order = np.argsort(ends - begins, kind="stable")
        rarest = order[0]
        found = self.places[begins[rarest]:ends[rarest]] - rarest
        for k in order[1:]:
            if not len(found):
                break
            own = self.places[begins[k]:ends[k]]
            next_at = np.minimum(np.searchsorted(own, found + k - slack), len(own) - 1)
            found = found[np.abs(own[next_at] - (found + k)) <= slack]
        return found

    def documents(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, side="right") - 1


def _merged(first: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, int]]:
    """Unions of overlapping or touching spans, given in ascending order."""
    reach = np.maximum.accumulate(last)
    cuts = np.flatnonzero(np.append(True, first[1:] > reach[:-1] + 1))
    yield from zip(first[cuts].tolist(), reach[np.append(cuts[1:], len(first)) - 1].tolist(), strict=True)


def _search(items: list[tuple[str, bytes | None]], window: int, slack: int, gap: int):
    """A task that looks up each window of the items in each segment."""
    hashes, bounds = hash_words([t for _, t in items], PUNCTUATION)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                segment = Segment(row, gap)
                begins, ends = segment.postings(hashes)
                present = np.concatenate([[0], np.cumsum(ends > begins)])
                hits: list[tuple] = []
                for k, (item, _) in enumerate(items):
                    a, b = int(bounds[k]), int(bounds[k + 1])
                    size = min(window, b - a)
                    if not size:
                        continue
                    runs = np.arange(a, b - size + 1)
                    runs = runs[present[runs + size] - present[runs] == size]
                    places = [segment.phrase(begins[r:r + size], ends[r:r + size], slack) for r in runs]
                    if not sum(map(len, places)):
                        continue
                    first = np.unique(np.concatenate(places)).astype(np.int64)
                    owner = segment.documents(first)
                    for d in np.unique(owner):
                        own = first[owner == d] - segment.starts[d]
                        last = np.minimum(own + size - 1 + slack, segment.lengths[d] - 1)
                        hits += [(row["segment"], int(d), item, *span) for span in _merged(np.maximum(own, 0), last)]
                columns = list(zip(*hits, strict=True)) or [()] * 5
                kinds = (pa.string(), pa.int32(), pa.string(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                                 ["segment", "document", "item_id", "first", "last"])

    return search


def benchmark_passages(index: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = 0,
                       gap: int = WINDOW) -> DataFrame:
    """Spans of document words that match windows of benchmark items.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window``
    consecutive words of an item, or all its words if they are fewer. With
    ``slack`` 0 the match is exact; otherwise it is a proximity match, where
    each word may be off by so many places. The items are searched in blocks of
    5,000, each against the whole index.

    Returns ``segment``, ``document`` (its number there), ``item_id``, ``first``
    and ``last`` word, from 0. Items without words match nothing.
    """
    if slack > gap:
        raise ValueError("the index parts documents by fewer places than the slack")
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                            F.col("text").cast("binary").alias("text")).where("text is not null")
    found, block = index.sparkSession.createDataFrame([], _HITS), []
    for row in rows.toLocalIterator():
        block.append((row.item_id, bytes(row.text)))
        if len(block) == QUERY_ITEMS:
            found, block = found.unionByName(index.mapInArrow(_search(block, window, slack, gap), _HITS)), []
    return found.unionByName(index.mapInArrow(_search(block, window, slack, gap), _HITS)) if block else found


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document repeats benchmark items.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside an occurrence of a window), ``items`` (sorted ids of the items
    found) and ``contaminated``. Null and empty texts have no words. Rows that
    repeat a doc_id are judged apart. An item without an id counts as item ''.
    """
    index = build_index(docs, window)
    hits = saved(benchmark_passages(index, benchmark, window, gap=window), "benchmark-hits")
    before = Window.partitionBy("segment", "document").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max("last").over(before), F.lit(-1))
    found = (hits.withColumn("new", F.greatest(F.lit(0), F.col("last") - F.greatest(reach, F.col("first") - 1)))
             .groupBy("segment", "document")
             .agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")))
    rows = (index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("document", "row"))
            .select("segment", "document", F.col("row.doc_ids").alias("doc_id"), F.col("row.lengths").alias("n_words")))
    return (rows.join(found, ["segment", "document"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", F.col("n_hit") > 0))
