"""SentencePiece encoding and decoding by an automaton and a single Viterbi pass.

An Aho-Corasick automaton over all pieces reads the text once. At each position
it follows the output links to every piece that ends there, and each of these
relaxes the best score of that position. Characters that no piece covers become
byte pieces. Since no piece spans the start of a word, words are segmented one
by one, many in the same pass, and remembered for a while.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from .word_codes import WordCodes
from .words import with_scores

SPACE = "▁"
#: Stands for a literal U+2581 in a text, which must not decode to a space. Valid texts hold no surrogates.
LITERAL = "\udfff"
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 100_000
LONG_WORD = 60
_SPACE_BYTES = SPACE.encode()
_MARK_INSIDE = re.compile(f"[A-Za-z][{re.escape(string.punctuation)}]")
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass(frozen=True)
class Pieces:
    """A piece vocabulary: text and score by id, and the kinds of ids with a special part."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    bytes_from: tuple[int, ...]
    unknown: int
    special: frozenset[int]

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a SentencePiece model file."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        of_byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        return cls(tuple(map(model.id_to_piece, ids)), tuple(map(model.get_score, ids)),
                   tuple(of_byte.get(b, model.unk_id()) for b in range(256)), model.unk_id(), frozenset(special))


class WordAutomaton:
    """The automaton as arrays, to read many words at the same time: first characters, then second ones, and so on.

    A state is the longest start of a piece that the text so far ends with; state 0 is none.
    """

    def __init__(self, pieces: Pieces, usable: list[int], fallback: float):
        self.fallback = fallback
        piece_of = {pieces.texts[i]: i for i in usable}
        states = {"": 0}
        for text in piece_of:
            for n in range(1, len(text) + 1):
                states.setdefault(text[:n], len(states))

        def longest_end(text: str, known: dict[str, int]) -> int:
            """The state of the longest end of ``text`` that is known."""
            return next((states[text[n:]] for n in range(len(text)) if text[n:] in known), 0)

        self.shorter = np.array([longest_end(t[1:], states) for t in states], np.int32)
        self.found = np.array([longest_end(t, piece_of) for t in states], np.int32)
        self.piece = np.array([piece_of.get(t, -1) for t in states], np.int32)
        self.length = np.array(list(map(len, states)), np.int32)
        self.score = np.array([pieces.scores[piece_of[t]] if t in piece_of else 0 for t in states])
        keys = np.array([states[t[:-1]] << 21 | ord(t[-1]) for t in states if t] + [1 << 62])
        order = np.argsort(keys)
        self.keys, self.targets = keys[order], (order + 1).astype(np.int32)

    def _read(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The states after one more character each."""
        out, left = np.zeros(len(chars), np.int32), np.arange(len(chars))
        while len(left):
            keys = states.astype(np.int64) << 21 | chars[left]
            at = np.searchsorted(self.keys, keys)
            hit = self.keys[at] == keys
            out[left[hit]] = self.targets[at[hit]]
            more = ~hit & (states > 0)
            left, states = left[more], self.shorter[states[more]]
        return out

    def segment(self, words: list[str]) -> list[bytes]:
        """The best pieces of each word, longest word first; nothing for a word that needs bytes."""
        sizes = np.array(list(map(len, words)), np.int64)
        begins = np.cumsum(sizes) - sizes
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        best = np.full((max(map(len, words), default=0) + 1, len(words)), -np.inf)
        via, spelled = np.zeros(best.shape, np.int32), np.zeros(len(words), bool)
        best[0], state = 0, np.zeros(len(words), np.int32)
        for end in range(1, len(best)):
            n = int(np.searchsorted(-sizes, -end, side="right"))
            state = self._read(state[:n], chars[begins[:n] + end - 1])
            match = self.found[state]
            word = np.flatnonzero(match)
            match = match[word]
            while len(word):
                total = best[end - self.length[match], word] + self.score[match]
                better = total > best[end, word]
                best[end, word[better]], via[end, word[better]] = total[better], match[better]
                match = self.found[self.shorter[match]]
                word, match = word[match > 0], match[match > 0]
            spelled[:n] |= best[end - 1, :n] + self.fallback > best[end, :n]
        steps, at, left = [], sizes.copy(), np.flatnonzero(~spelled & (sizes > 0))
        while len(left):
            last = via[at[left], left]
            steps.append((left, self.piece[last]))
            at[left] -= self.length[last]
            left = left[at[left] > 0]
        counts = np.zeros(len(words), np.int64)
        for own, _ in steps:
            counts[own] += 1
        stops = np.cumsum(counts)
        ids = np.zeros(int(counts.sum()), np.int32)
        for back, (own, last) in enumerate(steps, 1):
            ids[stops[own] - back] = last
        data, cuts = ids.tobytes(), [0, *(stops * 4).tolist()]
        return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class PieceEncoder:
    """Segments texts into the pieces whose scores have the greatest sum."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        usable = [i for i in range(len(pieces.texts)) if i not in pieces.special]
        for i in usable:
            self.automaton.add_word(pieces.texts[i], i)
        self.automaton.make_automaton()
        self.fallback = min(pieces.scores[i] for i in usable) - UNKNOWN_PENALTY
        self.together = WordAutomaton(pieces, usable, self.fallback)
        texts = [pieces.texts[i] for i in usable]
        self.by_words = not any(SPACE in t.lstrip(SPACE) or "\n" in t or " " in t for t in texts)
        newline = np.array(self.segment("\n"), np.int32).tobytes()
        self.words = WordCodes(self._learn, lambda t: self._whole(t.decode()), newline, REMEMBERED_WORDS,
                               marks=not any(map(_MARK_INSIDE.search, texts)))

    def segment(self, text: str) -> list[int]:
        """The best segmentation of a text whose spaces are marks: one pass, then back from its end."""
        best, via = [0.0] + [-np.inf] * len(text), [-1] * (len(text) + 1)
        texts, scores = self.pieces.texts, self.pieces.scores
        ready = 0
        for end, piece in self.automaton.iter(text):
            while ready < end:
                self._bridge(best, via, ready)
                ready += 1
            total = best[end + 1 - len(texts[piece])] + scores[piece]
            if total > best[end + 1]:
                best[end + 1], via[end + 1] = total, piece
        while ready < len(text):
            self._bridge(best, via, ready)
            ready += 1
        out, at = [], len(text)
        while at:
            piece = via[at]
            if piece >= 0:
                out.append(piece)
                at -= len(texts[piece])
            else:
                char = SPACE if text[at - 1] == LITERAL else text[at - 1]
                out += [self.pieces.bytes_from[b] for b in reversed(char.encode())]
                at -= 1
        return out[::-1]

    def _bridge(self, best: list[float], via: list[int], at: int) -> None:
        """Spell the character at ``at`` in bytes if no piece reaches its end by a better way."""
        if best[at] + self.fallback > best[at + 1]:
            best[at + 1], via[at + 1] = best[at] + self.fallback, -1

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """Segment many words at once. Those that are long or need bytes are segmented alone."""
        if not words:
            return []
        marked = b"\n".join([w.replace(b" ", _SPACE_BYTES) for w in words]).decode().split("\n")
        codes, short = [b""] * len(words), [k for k, w in enumerate(marked) if len(w) <= LONG_WORD]
        short.sort(key=lambda k: -len(marked[k]))
        for k, code in zip(short, self.together.segment([marked[k] for k in short]), strict=True):
            codes[k] = code
        return [c or np.array(self.segment(w), np.int32).tobytes() for c, w in zip(codes, marked, strict=True)]

    def _whole(self, text: str) -> bytes:
        """The ids of a text with a space before it."""
        marked = text.replace(SPACE, LITERAL).replace(" ", SPACE)
        chunks = _CHUNK.findall(marked) if self.by_words else [marked]
        return np.array([i for c in chunks for i in self.segment(c)], np.int32).tobytes()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Piece ids of each UTF-8 text; an empty text has none."""
        odd = [not self.by_words or t[:1] in (b" ", b"\n") or _SPACE_BYTES in t for t in texts]
        codes = self.words.encode([b" " + t if t else t for t in texts], odd)
        return [np.frombuffer(c, np.int32) for c in codes]


class PieceDecoder:
    """Turns piece ids back into text."""

    def __init__(self, pieces: Pieces):
        spelled = [t.replace(SPACE, " ").encode() for t in pieces.texts]
        for i in pieces.special:
            spelled[i] = b""
        for value, i in enumerate(pieces.bytes_from):
            spelled[i] = bytes([value]) if i != pieces.unknown else "⁇".encode()
        self.spelled = spelled

    def decode(self, ids: list[int]) -> str:
        """The text of these pieces, without the space that encoding put first."""
        return b"".join(map(self.spelled.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(pieces: Pieces) -> PieceEncoder:
    """The encoder of this process, which keeps its words from task to task."""
    return PieceEncoder(pieces)


def encode_pieces(docs: DataFrame, pieces: Pieces, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``pieces``, the piece ids of each whole text; null for a null text, none for an empty one."""
    encoder: list[PieceEncoder] = []

    def encode(texts: list[bytes | None]) -> list[pa.Array]:
        if not encoder:
            encoder.append(_encoder(pieces))
        ids = encoder[0].encode([t or b"" for t in texts])
        ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        missing = pa.array([t is None for t in texts])
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)), mask=missing)]

    return with_scores(docs, encode, "pieces array<int>", keep)


def decode_pieces(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` with ``text`` restored from ``pieces``; null where these are null."""
    names = [c for c in encoded.columns if c != "text"]
    schema = encoded.select(*names).schema.add("text", "string")

    def decode(batches):
        decoder = PieceDecoder(pieces)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                texts = [None if i is None else decoder.decode(i) for i in rows.column("pieces").to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*names, "text"])

    return encoded.select(*names).mapInArrow(decode, schema)
