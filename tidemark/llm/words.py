"""Splitting whole texts into words, as arrays of 64-bit word hashes.

A block of texts is split and hashed with array operations over its UTF-8
bytes, so the cost is a few nanoseconds per byte. Equal words have equal
hashes; different words differ but for one chance in about 2**60.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 19
SLICE_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_UPPER = range(ord("A"), ord("Z") + 1)


def _table(is_separator) -> bytes:
    """A byte table that lower-cases A-Z and turns separators into spaces."""
    lowered = [b + 32 if b in _UPPER else b for b in range(256)]
    return bytes(32 if is_separator(b) else b for b in lowered)


#: Words are runs of anything but ASCII white space.
WHITE_SPACE = _table(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
#: Words are runs of ASCII letters, digits and non-ASCII characters.
PUNCTUATION = _table(lambda b: not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1024)
        _POWERS["up"] = _powers(_BASE, size)
        _POWERS["down"] = _powers(pow(_BASE, -1, 1 << 64), size)
    return _POWERS["up"], _POWERS["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _slice_hashes(data: bytes, prefixes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Start and hashes of each word in bytes where spaces separate words.

    The hashes are a column for the whole word and one for its first bytes by each given length.
    """
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    np.not_equal(raw, 32, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    terms = raw.astype(np.uint64)
    terms += np.uint64(1)
    terms *= up[:len(raw)]
    np.cumsum(terms, out=sums[1:])
    stops = [ends, *(np.minimum(starts + n, ends) for n in prefixes)]
    return starts, np.stack([mixed((sums[e] - sums[starts]) * down[starts]) for e in stops], axis=1)


def hash_words(texts: list[bytes | None], table: bytes,
               prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and bounds: text ``i`` owns words ``bounds[i]:bounds[i + 1]``.

    With ``prefixes``, each word has a row of hashes: its own, then those of its
    first bytes by these lengths. A null text has no words. Long texts are cut at separators, so memory
    follows the words and not the square of anything.
    """
    parts = [t or b"" for t in texts]
    data = b" ".join(parts).translate(table)
    offsets = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=offsets[1:])
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros((0, 1 + len(prefixes)), np.uint64)], 0
    while at < len(data):
        end = at + SLICE_BYTES
        if end < len(data):
            cut = data.rfind(b" ", at, end)
            end = cut if cut > at else data.find(b" ", end)
            end = len(data) if end < 0 else end
        s, h = _slice_hashes(data[at:end], prefixes)
        starts.append(s + at)
        hashes.append(h)
        at = end
    found = np.concatenate(hashes)
    return found if prefixes else found[:, 0], np.searchsorted(np.concatenate(starts), offsets)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Runs of rows whose texts hold about ``limit`` bytes, with those texts as UTF-8."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        sizes = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            rows = batch.slice(at, end - at)
            yield rows, rows.column(column).cast(pa.binary()).to_pylist()
            at = end


def with_scores(docs: DataFrame, score: Callable[[list[bytes | None]], list[pa.Array]], fields: str,
                keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` with columns computed from their whole texts.

    ``score`` gets the texts of a run of rows and returns the columns that the
    DDL string ``fields`` names. They replace columns of the same name. ``keep``
    lists the columns of ``docs`` to return; by default all.
    """
    added = T._parse_datatype_string(fields).fields
    kept = [f for f in docs.schema.fields
            if f.name not in {a.name for a in added} and (keep is None or f.name in keep)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in names), *score(texts)],
                                             [*names, *(a.name for a in added)])

    read = list(dict.fromkeys([*names, "text"]))
    return docs.select(*read).mapInArrow(run, T.StructType([*kept, *added]))


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, with their bounds.

    A text with fewer words, but not none, has its whole sequence as its only run.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    new = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(bounds[:-1] - new[:-1], runs) + np.arange(new[-1])
    lengths = np.repeat(np.minimum(counts, width), runs)
    out = lengths.astype(np.uint64)
    for k in range(width):
        present = k < lengths
        word = hashes[np.where(present, first + k, 0)] if len(hashes) else out
        out = np.where(present, mixed(out * np.uint64(_BASE) + word), out)
    return out, new
