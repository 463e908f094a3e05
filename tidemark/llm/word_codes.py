"""Codes of whole texts, put together from the codes of their words.

Tokenizers treat most words alike wherever they stand. Texts are therefore cut
into words by array operations over their bytes, and only words that were not
met lately are encoded anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LETTER, _MARK, _SPACE, _NEWLINE = range(1, 5)


def _kind(byte: int) -> int:
    if byte >= 0x7F or byte <= 0x20:
        return {0x20: _SPACE, 0x0A: _NEWLINE}.get(byte, 0)
    return _LETTER if chr(byte).isalpha() else 0 if chr(byte).isdigit() else _MARK


_KINDS = np.array([_kind(b) for b in range(256)], np.uint8)


def cut_words(texts: list[bytes], marks: bool = True) -> tuple[pa.LargeBinaryArray, np.ndarray, np.ndarray]:
    """The words of all texts in a row, the bounds of each text among them, and which texts were not cut.

    A space starts a word, and a newline is one. With ``marks``, ASCII punctuation after an ASCII letter
    starts a word too. Nothing is lost, but a text gives no words if spaces or newlines stand side by side or at its end.
    """
    data = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    begins = np.concatenate([[0], ends])[:-1]
    full = begins < ends
    kinds = _KINDS[np.frombuffer(data, np.uint8)]
    blank = kinds >= _SPACE
    starts = blank.copy()
    starts[1:] |= kinds[:-1] == _NEWLINE
    if marks:
        starts[1:] |= (kinds[1:] == _MARK) & (kinds[:-1] == _LETTER)
    starts[begins[full]] = True
    double = np.flatnonzero(blank[1:] & blank[:-1]) + 1
    uncut = np.zeros(len(texts), bool)
    uncut[np.searchsorted(begins, double, side="right") - 1] = True
    uncut[full] |= blank[ends[full] - 1]
    cuts = np.append(np.flatnonzero(starts), len(data))
    words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    counts = np.searchsorted(cuts, ends) - np.searchsorted(cuts, begins)
    if uncut.any():
        words = words.filter(pa.array(np.repeat(~uncut, counts)))
        counts[uncut] = 0
    return words, np.concatenate([[0], np.cumsum(counts)]), uncut


_REMEMBERED = pa.schema([("word", pa.large_binary()), ("code", pa.large_binary())])


class WordCodes:
    """Encodes texts word by word and remembers the words, forgetting first those not met for a while.

    ``learn`` returns the codes of new words, in their order, and ``whole`` that of a text that cannot be
    cut. ``newline`` is the code of a newline, ``size`` how many words are remembered, or more if
    the last texts held more. Words stay in Arrow arrays, as an object for each would take most of the time.
    """

    def __init__(self, learn: Callable[[list[bytes]], Iterable[bytes]], whole: Callable[[bytes], bytes],
                 newline: bytes, size: int, marks: bool = True):
        self.learn, self.whole, self.size, self.marks = learn, whole, size, marks
        self.fixed = pa.record_batch([[b"\n"], [newline]], schema=_REMEMBERED)
        self.recent = self.older = self.fixed.slice(1)

    def _codes(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """The codes of these words, all different."""
        known = pa.concat_batches([self.fixed, self.recent, self.older])
        found = pc.index_in(words, value_set=known.column("word"))
        new = words.filter(found.is_null())
        learned = pa.array(list(self.learn(new.to_pylist())), pa.large_binary())
        places = found.fill_null(-1).to_numpy().astype(np.int64)
        places[places < 0] = len(known) + np.arange(len(new))
        codes = pa.concat_arrays([known.column("code"), learned]).take(pa.array(places))
        unused = np.ones(len(known) + len(new), bool)
        unused[places] = unused[0] = False
        self.recent = pa.record_batch([words, codes], schema=_REMEMBERED).filter(pa.array(places > 0))
        self.older = known.filter(pa.array(unused[:len(known)])).slice(0, max(0, self.size - len(words)))
        return codes

    def encode(self, texts: list[bytes], odd: list[bool]) -> list[bytes]:
        """The codes of each text. Those marked as ``odd`` are not cut."""
        words, bounds, uncut = cut_words([b"" if o else t for t, o in zip(texts, odd, strict=True)], self.marks)
        uncut |= np.array(odd, bool)
        if not len(words):
            return [self.whole(t) if w else b"" for t, w in zip(texts, uncut, strict=True)]
        places = words.dictionary_encode()
        _, offsets, data = self._codes(places.dictionary).take(places.indices).buffers()
        at, joined = np.frombuffer(offsets, np.int64)[bounds].tolist(), memoryview(data)
        return [self.whole(t) if w else bytes(joined[a:b])
                for t, w, a, b in zip(texts, uncut, at[:-1], at[1:], strict=True)]
