"""Simple quality rules that are weighed against each other instead of all having to pass.

Each rule looks at one measure of a text and votes good, bad or not at all. How
far a rule can be trusted is learned without labels: expectation-maximisation over
the combinations of votes in the corpus estimates how often it errs on good and on bad texts.
The quality of a text is the probability that it is good, given all votes on it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import hash_words, mixed, windows, with_scores

SPACES = b" \t\n\x0b\x0c\r"
#: Only white space separates words, and their case counts.
AS_WRITTEN = bytes(32 if b in SPACES else b for b in range(256))
REPEATED_RUN = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_alphanumeric", "n_latin", "n_capitals", "n_marks", "n_echoes")


@dataclass(frozen=True)
class Rule:
    """SQL conditions over the measures; where neither holds, the rule doesn't vote."""

    name: str
    bad: str
    good: str


# Several rules look at each kind of fault, as only their agreement tells how far to trust them.
# Those on letter case and word length only speak about texts in Latin script.
RULES = (
    Rule("length", "n_words < 10", "n_words >= 40"),
    Rule("word length", "2 * n_latin > word_chars and word_chars not between 2 * n_words and 15 * n_words",
         "2 * n_latin > word_chars and word_chars between 3 * n_words and 10 * n_words"),
    Rule("symbols by words", "10 * n_symbols > n_words", "50 * n_symbols < n_words"),
    Rule("symbols by characters", "50 * n_symbols > word_chars", "250 * n_symbols < word_chars"),
    Rule("letters and digits", "100 * n_alphanumeric < 88 * word_chars", "100 * n_alphanumeric > 92 * word_chars"),
    Rule("repeated lines", "n_lines > 3 and 10 * n_dup_lines > 3 * n_lines", "n_lines > 3 and 10 * n_dup_lines < n_lines"),
    Rule("repeated passages", "100 * n_repeat_words > 15 * n_words", "100 * n_repeat_words < 5 * n_words"),
    Rule("repeated words", "12 * n_echoes > n_words", "30 * n_echoes < n_words"),
    Rule("capitals", "2 * n_latin > word_chars and 10 * n_capitals > 3 * n_latin",
         "2 * n_latin > word_chars and 8 * n_capitals < n_latin"),
    Rule("punctuation", "n_marks > n_words", "n_marks between n_words / 50 and n_words / 2"),
)


def _bytes_in(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


_SYMBOLS, _MARKS = _bytes_in("#*$%&|<>"), _bytes_in(".,;:!?")
_CAPITALS = _bytes_in("".join(map(chr, range(65, 91))))
_LATIN = _CAPITALS | _bytes_in("".join(map(chr, range(97, 123))))
_CHARACTERS = (np.arange(256) & 0xC0 != 0x80) & ~np.isin(np.arange(256), list(SPACES))
_LETTERS = _LATIN | _bytes_in("0123456789") | (np.arange(256) >= 0xC0)


def _lines(text: bytes) -> tuple[int, int]:
    """How many lines have a word, and how many of these equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines), len(lines) - len(set(lines))


def _measure(texts: list[bytes | None]) -> list[pa.Array]:
    parts = [t or b"" for t in texts]
    raw = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    words, bounds = hash_words(texts, AS_WRITTEN)
    counts = np.diff(bounds)
    text_of = np.repeat(np.arange(len(parts), dtype=np.uint64), counts)
    runs, at = windows(words, bounds, REPEATED_RUN)
    run_text = np.repeat(np.arange(len(parts)), np.diff(at))
    _, which, often = np.unique(mixed(runs + mixed(run_text.astype(np.uint64))), return_inverse=True, return_counts=True)
    again = np.flatnonzero(often[which] > 1)
    first = again - at[run_text[again]] + bounds[run_text[again]]
    cover = np.zeros(len(words) + REPEATED_RUN + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + REPEATED_RUN, -1)
    echoes = np.zeros(len(words), bool)
    echoes[1:] = (words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])
    lines = np.array([_lines(p) for p in parts]).reshape(-1, 2)
    found = [counts, per_text(_CHARACTERS[raw], ends), per_text(_SYMBOLS[raw], ends), lines[:, 1],
             per_text(np.cumsum(cover)[:len(words)] > 0, bounds), lines[:, 0],
             *(per_text(kind[raw], ends) for kind in (_LETTERS, _LATIN, _CAPITALS, _MARKS)), per_text(echoes, bounds)]
    return [pa.array(f.astype(np.int64)) for f in found]


def measure_texts(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with whole-text measures, all zero for null texts; they replace columns of the same names.

    Words are runs of anything but ASCII white space. ``word_chars`` counts the
    characters of words, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines that equal an
    earlier one, ``n_repeat_words`` the words in runs of five that occur more than once.
    ``keep`` lists the columns of ``docs`` to return; by default all.
    """
    return with_scores(docs, _measure, ", ".join(f"{m} bigint" for m in MEASURES), keep)


def _vote(rule: Rule) -> Column:
    return F.when(F.expr(rule.bad), -1).when(F.expr(rule.good), 1).otherwise(0)


@dataclass(frozen=True)
class Trust:
    """The share of good texts, and for each rule how often it votes bad on good texts and on bad ones, if it votes."""

    good: float
    errs: np.ndarray

    def odds(self, votes: np.ndarray) -> np.ndarray:
        """The log odds that a text is good, for each row of votes."""
        weights = np.where(votes < 0, np.log(self.errs[0] / self.errs[1]),
                           np.where(votes > 0, np.log((1 - self.errs[0]) / (1 - self.errs[1])), 0))
        return np.log(self.good / (1 - self.good)) + weights.sum(axis=1)


def estimate_trust(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> Trust:
    """Learn from a row of -1, 0 and 1 for each combination of votes, which occurs ``counts`` times.

    Starts from rules that rarely find fault with good texts, and with a quarter of the bad ones; this
    also counts as much as ten texts of each kind. At least half of the texts count as good, and no
    rule finds more fault with good texts than with bad ones, so a text without a bad vote is always good.
    """
    start = np.tile([[0.02], [0.25]], votes.shape[1])
    trust = Trust(0.5, start)
    for _ in range(rounds):
        good = 1 / (1 + np.exp(-trust.odds(votes)))
        errs = np.stack([(share @ (votes < 0) + 10 * prior) / (share @ (votes != 0) + 10)
                         for share, prior in zip((good * counts, (1 - good) * counts), start, strict=True)])
        errs[1] = np.maximum(errs[1], errs[0])
        trust = Trust(max(0.5, (good @ counts + 10) / (counts.sum() + 20)), errs)
    return trust


def fit_rules(measured: DataFrame) -> Trust:
    """How far to trust each of ``RULES``, learned from all measured texts.

    The driver gets one row for each combination of votes, at most 3 to the power of the number of rules.
    """
    names = [r.name for r in RULES]
    rows = (measured.select(*[_vote(r).alias(r.name) for r in RULES]).groupBy(*names).agg(F.count("*").alias("texts"))
            .orderBy(*names).collect())
    return estimate_trust(np.array([r[:-1] for r in rows], int).reshape(-1, len(RULES)),
                          np.array([r[-1] for r in rows], float))


def judge(measured: DataFrame, trust: Trust) -> DataFrame:
    """``measured`` with ``quality``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under ten words, and those with over a fifth of their words in
    repeated passages. Of the others, those with a ``quality`` of a half or more are kept. A text that no rule finds bad is always kept.
    """
    odds = F.lit(float(trust.odds(np.zeros((1, len(RULES))))[0]))
    for rule, (on_good, on_bad) in zip(RULES, trust.errs.T, strict=True):
        vote = _vote(rule)
        odds += F.when(vote < 0, float(np.log(on_good / on_bad))).when(
            vote > 0, float(np.log((1 - on_good) / (1 - on_bad)))).otherwise(0.0)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumns({"quality": 1 / (1 + F.exp(-odds)), "base_failed": failed,
                                 "kept": ~failed & (odds >= 0)})
