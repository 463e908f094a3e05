"""Token sequences in binary record files, with an offset index for shuffled reads.

A record is the length of its payload (8 bytes), a masked checksum of these 8
bytes, the payload, and a masked checksum of the payload. The payload holds one
document's token ids as little-endian unsigned integers: of 16 bits if the
vocabulary fits, else of 32 bits. Beside each file of records lies an index
with the document id, offset and token count of every record, so a reader can
visit records in any order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.session import scratch_path

from .word_codes import WordCodes
from .words import text_blocks

INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("n_tokens", "<u4")])
NO_ID = -(1 << 63)
READ_BYTES = 4 << 20
_HEAD, _SUM = struct.Struct("<Q"), struct.Struct("<I")
#: White space other than spaces and newlines.
_ODD_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
WORDS_AT_ONCE = 1000
ENCODED_BYTES = 4 << 20
REMEMBERED_WORDS = 300_000


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that checksums of data that holds checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record of the file format."""
    head = _HEAD.pack(len(payload))
    return b"".join((head, _SUM.pack(masked_checksum(head)), payload, _SUM.pack(masked_checksum(payload))))


def unframe(data: memoryview, at: int) -> tuple[memoryview, int]:
    """The payload of the record at ``at``, and where the next one starts. Raises if a checksum differs."""
    head = data[at:at + 8]
    size = _HEAD.unpack(head)[0]
    if _SUM.unpack(data[at + 8:at + 12])[0] != masked_checksum(head):
        raise ValueError(f"damaged record length at byte {at}")
    end = at + 12 + size
    payload = data[at + 12:end]
    if _SUM.unpack(data[end:end + 4])[0] != masked_checksum(payload):
        raise ValueError(f"damaged record at byte {at}")
    return payload, end + 4


class CachedEncoder:
    """A byte-level BPE tokenizer that encodes a word once while it remembers it.

    The tokenizer always parts its input between a visible character and a space
    or newline, after a newline, and between a letter and punctuation. Text cut
    there gives the same ids as the whole text. Texts with odd white space or
    with one of the tokenizer's special tokens are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.lengths = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.lengths[i] = len(token)
        self.newline = self._ids(["\n"])[0]
        self.odd: dict[bytes, list[bytes]] = {}
        for text in (*(t.content for t in self.tokenizer.get_added_tokens_decoder().values()), *_ODD_SPACES):
            self.odd.setdefault(text.encode()[:1], []).append(text.encode())
        self.words = WordCodes(self._learn, lambda t: self._ids([t.decode()])[0].tobytes(), self.newline.tobytes(),
                               REMEMBERED_WORDS)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of words without newlines, many at a time. A space parts words, and a newline is put before others.

        The tokens of a byte-level vocabulary have a character for each byte, which tells where a word's ids end.
        """
        parts = [w if w[:1] == b" " else b"\n" + w for w in words]
        groups = [b"".join(parts[at:at + WORDS_AT_ONCE]).decode() for at in range(0, len(parts), WORDS_AT_ONCE)]
        ids = np.concatenate([np.zeros(0, self.kind), *self._ids(groups)])
        ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        begins = ends - np.array([len(w) for w in words], np.int64)
        reached, width, data = np.cumsum(self.lengths[ids]), self.kind.itemsize, ids.tobytes()
        first, last = (np.searchsorted(reached, at, side="right") * width for at in (begins, ends))
        return (data[a:b] for a, b in zip(first.tolist(), last.tolist(), strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, as little-endian integers of the encoder's width."""
        return self.words.encode(texts, [len(self.newline) != 1 or self._is_odd(t) for t in texts])

    def _is_odd(self, text: bytes) -> bool:
        """Whether a text holds odd white space or a special token. Single bytes are found much faster than more."""
        return any(first in text and any(map(text.__contains__, more)) for first, more in self.odd.items())


@lru_cache(maxsize=1)
def _encoder(definition: str) -> CachedEncoder:
    """The encoder of this process, which keeps its words from task to task. Tasks already use all cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return CachedEncoder(definition)


def _writer(folder: str, definition: str, end_id: int):
    """A task that writes its documents, in the order they come, as one file of records with its index."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, context = _encoder(definition), TaskContext.get()
        last = np.array([end_id], encoder.kind).tobytes()
        files, root = FileSystem.from_uri(folder)
        shard, own = context.partitionId(), f"{root}/attempt-{context.taskAttemptId()}"
        entries, at = [], 0
        with files.open_output_stream(own) as out:
            for rows, texts in text_blocks(batches, limit=ENCODED_BYTES):
                ids = rows.column("doc_id").fill_null(NO_ID).to_pylist()
                for doc_id, payload in zip(ids, encoder.encode([t or b"" for t in texts]), strict=True):
                    record = frame(payload + last)
                    out.write(record)
                    entries.append((doc_id, at, len(payload) // encoder.kind.itemsize + 1))
                    at += len(record)
        index = np.array(entries, INDEX_ENTRY)
        with files.open_output_stream(f"{own}.index") as out:
            out.write(frame(encoder.kind.str.encode() + index.tobytes()))
        files.move(f"{own}.index", f"{root}/tokens-{shard:06d}.index")
        files.move(own, f"{root}/tokens-{shard:06d}.records")
        yield pa.RecordBatch.from_pydict({"shard": [shard], "n_tokens": [int(index["n_tokens"].sum(dtype=np.int64))]})

    return write


def write_token_records(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and store them in ascending doc_id order.

    The files go to ``folder``, a URI on shared storage; by default a new folder
    under the session's checkpoint folder. Each document ends with ``end_id``; a
    null text is only that. Documents without an id come first, and those that
    share one are ordered by text. A repeated task replaces its own files.

    Returns a row for each file: ``shard``, ``folder``, ``start`` (tokens in earlier files), ``n_tokens``.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "token-records")
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = source.read()
    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    written = ordered.mapInArrow(_writer(folder, definition, end_id), "shard bigint, n_tokens bigint").collect()
    rows, start = [], 0
    for shard, n in sorted(written):
        rows.append((shard, folder, start, n))
        start += n
    return spark.createDataFrame(rows, "shard bigint, folder string, start bigint, n_tokens bigint")


class TokenFile:
    """One file of records. ``file[k]`` reads record ``k`` alone; ``runs`` reads all in order."""

    def __init__(self, folder: str, shard: int):
        self.files, root = FileSystem.from_uri(folder)
        self.path = f"{root}/tokens-{shard:06d}"
        with self.files.open_input_stream(f"{self.path}.index") as source:
            content, _ = unframe(memoryview(source.read()), 0)
        self.kind = np.dtype(bytes(content[:3]).decode())
        self.index = np.frombuffer(content[3:], INDEX_ENTRY)

    def __len__(self) -> int:
        return len(self.index)

    def _sizes(self) -> np.ndarray:
        return self.index["n_tokens"].astype(np.int64) * self.kind.itemsize + 16

    def __getitem__(self, k: int) -> np.ndarray:
        with self.files.open_input_file(f"{self.path}.records") as source:
            data = source.read_at(int(self._sizes()[k]), int(self.index["offset"][k]))
        return np.frombuffer(unframe(memoryview(data), 0)[0], self.kind)

    def runs(self) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Index entries and ids of a few megabytes of records at a time."""
        ends = np.cumsum(self._sizes())
        with self.files.open_input_stream(f"{self.path}.records") as source:
            first = 0
            while first < len(self):
                before = int(ends[first - 1]) if first else 0
                stop = max(first + 1, int(np.searchsorted(ends, before + READ_BYTES, side="right")))
                data, at, ids = memoryview(source.read(int(ends[stop - 1]) - before)), 0, []
                for _ in range(first, stop):
                    payload, at = unframe(data, at)
                    ids.append(np.frombuffer(payload, self.kind))
                yield self.index[first:stop], ids
                first = stop


def _reader() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                for index, ids in TokenFile(row["folder"], row["shard"]).runs():
                    counts = index["n_tokens"].astype(np.int64)
                    doc_ids = index["doc_id"].copy()
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(start + np.cumsum(counts) - counts),
                        pa.array(counts), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])
                    start += int(counts.sum())

    return read


def read_token_records(written: DataFrame) -> DataFrame:
    """Read the files that ``write_token_records`` lists, checking every checksum.

    Returns ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``
    and ``ids`` as little-endian unsigned 32-bit integers.
    """
    files = written.repartition(max(1, written.count()), "shard")
    return files.mapInArrow(_reader(), "doc_id bigint, start bigint, n_tokens bigint, ids binary")
