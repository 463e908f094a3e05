"""How far the sources of a corpus differ in the terms they use, language by language.

A term's smoothed frequency in a source is an integer share of a thousand million.
Two sources are as far apart as their shares differ, summed over all terms. Most
terms are missing from most sources, and a missing term has the same share
everywhere in a source. So the distance is that of two sources without any
terms, corrected for the terms that one source has, and once more for those that both have.

The last correction comes from a tree of term rows. A row lists the counts of one
term by source, in the order of the sources. Rows that begin alike share
nodes, and each node is compared with each of its ancestors once, however many terms pass through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import saved
from .words import text_blocks

SHARES = 1_000_000_000
PRIOR = 5
TREE_NODES = 1 << 17
BLOCK_BYTES = 1 << 22
#: Lower-cases A-Z and turns all other ASCII characters but letters into spaces.
TERMS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
_PAIR_FIELDS = "lang string, source string, item string, value bigint"


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed frequency of a term; whole numbers of up to 38 digits keep it exact."""
    wide = [c.cast("decimal(28,0)") for c in (count + PRIOR, total + PRIOR * terms)]
    return F.call_function("div", wide[0] * F.lit(SHARES).cast("decimal(10,0)"), wide[1]) + 1


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by language, source and term, one set for each few megabytes of text."""
    for rows, texts in text_blocks(batches, limit=BLOCK_BYTES):
        pieces = pc.ascii_split_whitespace(pa.array([t.translate(TERMS) for t in texts], pa.string()))
        words, row = pc.list_flatten(pieces), pc.list_parent_indices(pieces)
        full = pc.not_equal(words, "")
        coded = words.filter(full).dictionary_encode()
        n = max(len(coded.dictionary), 1)
        inside, count = np.unique(row.filter(full).to_numpy().astype(np.int64) * n + coded.indices.to_numpy(), return_counts=True)
        known: dict[tuple[str, str], int] = {}
        group = np.array([known.setdefault(key, i) for i, key in enumerate(
            zip(rows.column("lang").to_pylist(), rows.column("source").to_pylist(), strict=True))])
        places, where = np.unique(group[inside // n] * n + inside % n, return_inverse=True)
        first = pa.array(places // n)
        yield pa.RecordBatch.from_arrays([
            rows.column("lang").take(first), rows.column("source").take(first), coded.dictionary.take(pa.array(places % n)),
            pa.array(np.bincount(where, count, len(places)).astype(np.int64)), pa.array(np.bincount(where, minlength=len(places)))],
            ["lang", "source", "term", "count", "docs"])


def _term_counts(docs: DataFrame) -> DataFrame:
    """How often each source has each term, and in how many documents.

    Terms are runs of ASCII letters, lower-cased, and of all characters beyond ASCII.
    """
    return (docs.select("lang", "source", "text")
            .mapInArrow(_count_terms, "lang string, source string, term string, count bigint, docs bigint")
            .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


class TermTree:
    """Nodes of one language's term rows; paths from the root are beginnings of rows."""

    def __init__(self) -> None:
        self._places: dict[tuple, int] = {}
        self._parents: list[int] = []
        self._items: list[tuple[str, int, int]] = []
        self._terms: list[int] = []

    def __len__(self) -> int:
        return len(self._parents)

    def insert(self, row: list[dict], terms: int) -> None:
        """Add the row that ``terms`` terms have."""
        at = -1
        for item in row:
            key = (at, item["source"], item["count"])
            at = self._places.setdefault(key, len(self._parents))
            if at == len(self._parents):
                self._parents.append(key[0])
                self._items.append((item["source"], item["share"], item["missing"]))
                self._terms.append(0)
            self._terms[at] += terms

    def corrections(self) -> dict[tuple[str, str], int]:
        """For each two sources, what the terms that both have add to their distance."""
        names, source = np.unique([i[0] for i in self._items], return_inverse=True)
        share, missing = (np.array([i[k] for i in self._items], np.int64) for k in (1, 2))
        terms, parents = np.array(self._terms, np.int64), np.array(self._parents)
        sums = np.zeros(len(names) ** 2, np.int64)
        node, above = np.arange(len(parents)), parents
        while True:
            node, above = node[above >= 0], above[above >= 0]
            if not len(node):
                break
            apart = (abs(share[above] - share[node]) - abs(share[above] - missing[node])
                     - abs(missing[above] - share[node]) + abs(missing[above] - missing[node]))
            np.add.at(sums, source[above] * len(names) + source[node], terms[node] * apart)
            above = parents[above]
        return {(str(names[k // len(names)]), str(names[k % len(names)])): int(sums[k]) for k in np.flatnonzero(sums)}


def _pair_rows(lang: str, found: dict[tuple[str, str], int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([lang] * len(found), pa.string()), pa.array([a for a, _ in found], pa.string()),
        pa.array([b for _, b in found], pa.string()), pa.array(found.values(), pa.int64())],
        ["lang", "source", "item", "value"])


def _both_have(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for terms that both sources have, from sorted term rows."""
    lang, tree = None, TermTree()
    for batch in batches:
        for row in batch.to_pylist():
            if len(tree) and (row["lang"] != lang or len(tree) > TREE_NODES):
                yield _pair_rows(lang, tree.corrections())
                tree = TermTree()
            lang = row["lang"]
            tree.insert(row["row"], row["terms"])
    if len(tree):
        yield _pair_rows(lang, tree.corrections())


def _one_has(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances of a source to all others of its language, as if those had no terms."""
    for batch in batches:
        for row in batch.to_pylist():
            kept, missing = row["kept"], row["missing"]
            shares, terms = (np.array([h[k] for h in row["shares"]], np.int64) for k in ("share", "terms"))
            order = np.argsort(shares)
            shares, terms = shares[order], terms[order]
            below = np.concatenate([[0], np.cumsum(terms)])
            sums = np.concatenate([[0], np.cumsum(terms * shares)])
            found = {}
            for other in row["others"]:
                name, level = other["source"], other["missing"]
                if name != row["source"]:
                    k = int(np.searchsorted(shares, level))
                    apart = int(sums[-1] - 2 * sums[k] + level * (2 * below[k] - below[-1])) - int(below[-1]) * abs(missing - level)
                    a, b = sorted((row["source"], name))
                    found[a, b] = apart + (kept * abs(missing - level) if a == row["source"] else 0)
            yield _pair_rows(row["lang"], found)


@dataclass(frozen=True)
class SourceAudit:
    """``pairs``: the distance of every two sources of a language, both ways round.

    ``terms``: what each source says more often than its language does, with the difference.
    Both have ``lang``, ``source``, ``item`` and ``value``.
    """

    pairs: DataFrame
    terms: DataFrame

    def ranked(self, terms: int = 50) -> DataFrame:
        """Both parts with ranks: all pairs, and the first ``terms`` terms of each source."""
        def rank(rows: DataFrame, part: str) -> DataFrame:
            by = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
            return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                               F.row_number().over(by).alias("rank"))

        return rank(self.pairs, "pair").unionByName(rank(self.terms, "term").where(F.col("rank") <= terms))


def audit_sources(docs: DataFrame, least_docs: int = 30) -> SourceAudit:
    """Compare the sources of each language by the terms that occur in ``least_docs`` of its documents or more.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty text. Other
    columns are ignored, and repeated rows count each time. Sources without terms
    take part. A language with one source has no pairs, and one without common terms has distances of 0.

    A term's row holds one count for each source, and each source meets all others of its language, as the
    result itself has a row for each two of them.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = saved(_term_counts(texts), "term-counts")
    common = (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("all"))
              .where(F.col("docs") >= least_docs).select("lang", "term", "all"))
    kept = saved(counts.join(common, ["lang", "term"]).select("lang", "source", "term", "count", "all"), "common-terms")

    langs = common.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all").alias("whole"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = (texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .na.fill(0, ["kept", "total", "whole"]))
    none = F.lit(0).cast("bigint")
    groups = saved(groups.withColumn("missing", F.when(F.col("kept") > 0, _share(none, F.col("total"), F.col("kept")))
                                     .otherwise(none)), "sources")

    shared = (kept.join(groups, ["lang", "source"])
              .withColumn("share", _share(F.col("count"), F.col("total"), F.col("kept")))
              .withColumn("usual", _share(F.col("all"), F.col("whole"), F.col("kept"))))
    terms = shared.where("share > usual").select("lang", "source", F.col("term").alias("item"),
                                                 (F.col("share") - F.col("usual")).alias("value"))

    rows = (shared.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "count", "share", "missing")))
                                               .alias("row"))
            .groupBy("lang", "row").agg(F.count("*").alias("terms")))
    both = rows.orderBy("lang", "row").mapInArrow(_both_have, _PAIR_FIELDS)

    spread = (shared.groupBy("lang", "source", "share").agg(F.count("*").alias("terms"))
              .groupBy("lang", "source").agg(F.collect_list(F.struct("share", "terms")).alias("shares")))
    others = groups.groupBy("lang").agg(F.collect_list(F.struct("source", "missing")).alias("others"))
    one = (groups.select("lang", "source", "kept", "missing").join(spread, ["lang", "source"], "left").join(others, "lang")
           .withColumn("shares", F.coalesce("shares", F.array().cast("array<struct<share:bigint,terms:bigint>>")))
           .mapInArrow(_one_has, _PAIR_FIELDS))

    apart = one.unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    two_ways = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    pairs = apart.select("lang", "value", F.inline(two_ways)).select("lang", "source", "item", "value")
    return SourceAudit(pairs, terms)
