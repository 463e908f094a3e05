"""Near-duplicate documents by MinHash, banding and connected components.

Every text becomes a set of word shingles. Minima of many universal hash
functions make its signature, and documents that agree on one band of the
signature are candidates. Candidates with similar signatures are confirmed on
their full shingle sets, and confirmed links are joined to components.

The work grows with the documents, not with pairs: equal texts are one node,
and each document is first compared with one other of its buckets. Documents
joined by buckets but not by links form a group. A task compares the members of a small group. Those of a
large group are compared with one central document, the pivot. Two members that are near each other then
share shingles that the pivot lacks, or one is smaller than the pivot, so the
group falls apart into smaller ones that are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .components import connected_components
from .storage import saved
from .words import WHITE_SPACE, hash_words, text_blocks, windows


#: Groups of up to this many documents are compared in one task; larger ones are split first.
SMALL_GROUP = 512


@dataclass(frozen=True)
class Similarity:
    """What counts as near: Jaccard similarity of ``width``-word shingle sets, in percent.

    With 36 bands of 5 minima, a pair at 80 % shares no band with a chance of
    6 in 10 million.
    """

    width: int = 5
    percent: int = 80
    bands: int = 36
    rows: int = 5

    @property
    def least_agreement(self) -> int:
        """Signature positions that agree, at the least, for a pair this near: six deviations below the mean."""
        n, p = self.bands * self.rows, self.percent / 100
        return max(0, int(n * p - 6 * (n * p * (1 - p)) ** 0.5))


def _signer(near: Similarity):
    """A task that turns texts into signatures."""
    draws = np.random.default_rng(20240229)
    n = near.bands * near.rows
    factors = draws.integers(0, 1 << 31, n, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draws.integers(0, 1 << 32, n, np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            hashes, bounds = hash_words(texts, WHITE_SPACE)
            runs, at = windows(hashes, bounds, near.width)
            sets = [np.unique(runs[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            minima = np.zeros((n, len(sets)), np.uint32)
            if len(full):
                values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
                starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                for k in range(n):
                    minima[k, full] = np.minimum.reduceat(values * factors[k] + shifts[k], starts)
            keys = np.zeros((near.bands, len(sets)), np.uint64)
            for r in range(near.rows):
                part = minima[r::near.rows].astype(np.uint64)
                keys = (keys ^ part) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(29)
            keys += np.arange(near.bands, dtype=np.uint64)[:, None] * np.uint64(0xD6E8FEB86659FD93)
            flat = np.ascontiguousarray(keys.T).view(np.int64).ravel()
            short = np.ascontiguousarray(minima.T.astype(np.uint8))
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array([xxhash.xxh3_128_digest(hashes[a:b].tobytes()) if b > a else None
                          for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * near.bands, pa.int32()), pa.array(flat)),
                pa.array([s.tobytes() for s in short], pa.binary()),
            ], ["doc_id", "n_shingles", "content", "bands", "signature"])

    return sign


def _shingler(near: Similarity):
    """A task that turns texts into arrays of their distinct shingles."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            runs, at = windows(*hash_words(texts, WHITE_SPACE), near.width)
            sets = [np.unique(runs[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64))),
            ], ["doc_id", "shingles"])

    return shingle


def _agreement(least: int):
    """A task that keeps the pairs whose signatures agree in ``least`` places or more."""

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                    for c in ("u_signature", "v_signature"))
            yield batch.select(["u", "v"]).filter(pa.array((a == b).sum(axis=1) >= least))

    return agree


def _linked(pairs: DataFrame, sets: DataFrame, near: Similarity) -> DataFrame:
    """The pairs ``(u, v)`` whose full shingle sets are near enough."""
    side = {c: sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "uv"}
    both = F.size(F.array_intersect("u_set", "v_set"))
    return (pairs.join(side["v"], "v").join(side["u"], "u")
            .where(100 * both >= near.percent * (F.size("u_set") + F.size("v_set") - both))
            .select("u", "v"))


def _similar_signatures(pairs: DataFrame, texts: DataFrame, near: Similarity) -> DataFrame:
    for c in "uv":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(c), F.col("signature").alias(f"{c}_signature")), c)
    return pairs.mapInArrow(_agreement(near.least_agreement), "u bigint, v bigint")


def _compared(pairs: DataFrame, sets: DataFrame, near: Similarity) -> DataFrame:
    """Documents against the pivots of their groups, on full shingle sets.

    ``linked`` tells whether the two are near enough. The rest says by what the
    document may still be near others of its group. Such a link takes a number of
    common shingles, and those inside the pivot are at most ``both``. So either

    * ``lacking`` or more of the shingles in ``rest``, outside the pivot, are common; or
    * ``both`` is enough. If the pivot is not linked with both documents, one of
      them is then smaller than the pivot. ``smaller`` marks documents open to this case.
    """
    side = {c: sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in ("doc_id", "pivot")}
    size, both = F.size("doc_id_set"), F.col("both")
    partner = F.greatest("least", F.ceil(size * near.percent / 100))
    lacking = F.ceil((size + partner) * near.percent / (100 + near.percent)) - both
    linked = (100 + near.percent) * both >= near.percent * (size + F.size("pivot_set"))
    return (pairs.join(side["pivot"], "pivot").join(side["doc_id"], "doc_id")
            .withColumn("rest", F.array_except("doc_id_set", "pivot_set"))
            .withColumn("both", size - F.size("rest"))
            .select("pivot", "doc_id", "size", "weight", linked.alias("linked"), "rest",
                    F.greatest(lacking, F.lit(1)).cast("int").alias("lacking"),
                    ((lacking <= 0) & (~linked | (size < F.size("pivot_set")))).alias("smaller")))


def _smaller_groups(compared: DataFrame) -> DataFrame:
    """Groups in which the documents still to be compared meet.

    Only shingles that several documents have outside their pivot count. Of two
    sets that share k shingles, the first ones in a fixed order, all but k - 1, meet. The rarest come first,
    so that passages that many documents share bring few of them together.
    """
    rest = (compared.select("pivot", "doc_id", "size", "weight", "lacking", F.explode("rest").alias("shingle"))
            .withColumn("group", F.xxhash64("pivot", "shingle")).drop("shingle"))
    common = rest.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    first = F.slice("common", 1, F.greatest(F.size("common") - F.col("lacking") + 1, F.lit(0)))
    meeting = (rest.join(common, "group").groupBy("pivot", "doc_id", "size", "weight", "lacking")
               .agg(F.array_sort(F.collect_list(F.struct("n", "group"))).alias("common"))
               .select(F.explode(first).alias("shared"), "doc_id", "size", "weight")
               .select("shared.group", "doc_id", "size", "weight"))
    return meeting.unionByName(compared.where("smaller").select(
        F.xxhash64("pivot").alias("group"), "doc_id", "size", "weight"))


def _open_groups(groups: DataFrame, components: DataFrame) -> DataFrame:
    """The documents of groups that lie in several components, with the pivot and the number of documents of their group.

    The pivot is the document of most weight: one that shares buckets with many
    has few shingles of its own, and leaves little to compare.
    """
    placed = (groups.join(components, groups.doc_id == components.node, "left")
              .select("group", "doc_id", "size", "weight", F.coalesce("component", "doc_id").alias("component")))
    pivots = (placed.groupBy("group")
              .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("size").alias("least"),
                   F.max(F.struct("weight", -F.col("size"), "doc_id")).alias("top"), F.count("*").alias("members"))
              .where("low < high").select("group", "least", "members", F.col("top.doc_id").alias("pivot")))
    return placed.join(pivots, "group")


def _linker(near: Similarity):
    """A task that links the documents of one small group, comparing only those not yet joined and of like size."""

    def link(group: pa.Table) -> pa.Table:
        shingles = group.column("shingles").combine_chunks()
        ends = np.cumsum(shingles.value_lengths().to_numpy())
        sets = np.split(shingles.flatten().to_numpy(), ends[:-1])
        ids, parts = group.column("doc_id").to_pylist(), np.array(group.column("component").to_pylist())
        order, found = sorted(range(len(sets)), key=lambda k: len(sets[k])), []
        for i, large in enumerate(order):
            for small in reversed(order[:i]):
                if 100 * len(sets[small]) < near.percent * len(sets[large]):
                    break
                if parts[small] != parts[large]:
                    both = len(np.intersect1d(sets[small], sets[large], assume_unique=True))
                    if 100 * both >= near.percent * (len(sets[small]) + len(sets[large]) - both):
                        found.append((ids[small], ids[large]))
                        parts[parts == parts[small]] = parts[large]
        return pa.table({"u": pa.array([u for u, _ in found], pa.int64()), "v": pa.array([v for _, v in found], pa.int64())})

    return link


def _links_within(members: DataFrame, sets: DataFrame, near: Similarity) -> DataFrame:
    """Links between documents of small groups; groups of the same documents are compared once."""
    once = (members.groupBy("group").agg(F.array_sort(F.collect_set(F.struct("doc_id", "component"))).alias("docs"))
            .select("docs").distinct())
    return (once.select(F.xxhash64("docs").alias("group"), F.inline("docs")).join(sets, "doc_id")
            .groupBy("group").applyInArrow(_linker(near), "u bigint, v bigint"))


def near_duplicates(docs: DataFrame, near: Similarity = Similarity()) -> DataFrame:
    """Group near-duplicate documents.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are
    ignored. Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``
    (size of the shingle set), ``component_id`` (smallest doc_id reachable over
    links, itself included) and ``kept`` (whether it is that document).

    Null, empty and blank texts have no shingles and link with nothing. Rows
    that repeat a doc_id are one document and get the same outcome. A row
    without a doc_id joins no group: its component is null and it is kept.
    """
    signed = saved(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _signer(near), "doc_id bigint, n_shingles bigint, content binary, bands array<bigint>, signature binary"),
        "signatures")
    known = signed.where("content is not null and doc_id is not null")
    texts = saved(known.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"), F.first("signature").alias("signature")),
        "distinct-texts")

    banded = texts.select("doc_id", "size", F.explode("bands").alias("band"))
    buckets = (banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                            F.count("*").alias("n"))
               .where("first < last").select("band", "first", "n"))
    members = saved(banded.join(buckets, "band").groupBy(F.col("first").alias("group"), "doc_id", "size")
                    .agg(F.count("*").alias("bands"), F.sum("n").alias("weight")), "bucket-members")
    sets = saved(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
                 .join(members.select("doc_id").distinct(), "doc_id", "left_semi")
                 .mapInArrow(_shingler(near), "doc_id bigint, shingles array<bigint>"), "shingle-sets")

    nearest = members.where("doc_id > group").groupBy(F.col("doc_id").alias("u")).agg(
        F.max_by("group", F.struct("bands", -F.col("group"))).alias("v"))
    links = _linked(_similar_signatures(nearest, texts, near), sets, near)
    groups = (members.groupBy(F.col("doc_id").alias("node"), "size").agg(F.sum("weight").alias("weight"))
              .join(connected_components(members.select(F.col("doc_id").alias("u"), F.col("group").alias("v"))), "node")
              .select(F.col("component").alias("group"), F.col("node").alias("doc_id"), "size", "weight"))
    components = saved(connected_components(links), "components")
    while True:
        members = saved(_open_groups(groups, components), "open-groups")
        if members.isEmpty():
            break
        large = (members.where((F.col("members") > SMALL_GROUP) & (F.col("doc_id") != F.col("pivot")))
                 .groupBy("pivot", "doc_id", "size").agg(F.min("least").alias("least"), F.max("weight").alias("weight")))
        compared = saved(_compared(large, sets, near), "compared")
        links = saved(_links_within(members.where(F.col("members") <= SMALL_GROUP), sets, near).unionByName(
            compared.where("linked").select(F.col("doc_id").alias("u"), F.col("pivot").alias("v"))), "links")
        if not links.isEmpty():
            components = saved(connected_components(components.toDF("u", "v").unionByName(links)), "components")
        if compared.isEmpty():
            break
        groups = saved(_smaller_groups(compared), "groups")

    copies = known.select("content", "doc_id").join(
        texts.select("content", F.col("doc_id").alias("node")), "content")
    placed = (copies.join(components, "node", "left")
              .groupBy("doc_id").agg(F.min(F.coalesce("component", "node")).alias("component_id")))
    return (signed.select("doc_id", "n_shingles").join(placed, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
