"""Physical layout of published tables and replicated dimensions.

* A shard key co-locates rows by key: the table is bucketed, so a later
  join or aggregation on the key reads matching buckets without a shuffle.
  Without a shard key the unique key is used; without either the table is
  keyless.
* A sort key orders rows inside every stored file, so Parquet min/max
  statistics skip row groups on range reads.
* A replicated table is a small dimension copied to every worker at the
  join (a broadcast).  Its size is measured first; above the limit the join
  falls back to a shuffle join with NULL keys split off, so a size misjudged
  at design time cannot sink the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import NumericType, StringType

from tidemark.sinks.warehouse import PublishError

DEFAULT_REPLICATED_LIMIT = 64 * 1024 * 1024


class LayoutError(PublishError):
    """A layout that cannot be built."""


@dataclass(frozen=True)
class Layout:
    shard_key: Sequence[str] | None = None
    sort_key: Sequence[str] = ()
    replicated: bool = False
    unique_key: Sequence[str] | None = None
    buckets: int | None = None

    def publish_options(self) -> dict:
        """Keyword arguments for :meth:`Warehouse.publish`."""
        if self.replicated and self.shard_key:
            raise LayoutError("a replicated table cannot also have a shard key")
        key = list(self.shard_key or self.unique_key or [])
        opts: dict = {}
        if key and not self.replicated:
            opts["bucket_by"] = key
            if self.buckets:
                opts["buckets"] = self.buckets
        if self.sort_key:
            opts["sort_by"] = list(self.sort_key)
        return opts


def estimated_bytes(df: DataFrame) -> int:
    """Bytes the rows occupy, measured with one aggregate (text by length)."""
    parts = []
    for f in df.schema:
        if isinstance(f.dataType, StringType):
            parts.append(F.coalesce(F.length(F.col(f.name)).cast("long"), F.lit(0)))
        elif isinstance(f.dataType, NumericType):
            parts.append(F.lit(8))
        else:
            parts.append(F.lit(16))
    total = df.agg(F.sum(sum(parts[1:], parts[0]) + F.lit(16)).alias("b")).first()["b"] if parts else 0
    return int(total or 0)


def replicated_left_join(fact: DataFrame, dim: DataFrame, key: str,
                         limit_bytes: int = DEFAULT_REPLICATED_LIMIT, layout: Layout | None = None) -> DataFrame:
    """Left join of a large table to a small dimension copied to every worker.

    The dimension is broadcast only after its measured size is below
    ``limit_bytes``; otherwise rows with a NULL key skip the join (they can
    match nothing) and the rest use a shuffle join, where adaptive
    execution splits a hot key.
    """
    if layout is not None:
        layout.publish_options()
    if estimated_bytes(dim) <= limit_bytes:
        return fact.join(F.broadcast(dim), key, "left")
    dim_cols = [c for c in dim.columns if c != key]
    nulls = fact.where(F.col(key).isNull()).select(
        *fact.columns, *[F.lit(None).cast(dim.schema[c].dataType).alias(c) for c in dim_cols])
    return fact.where(F.col(key).isNotNull()).join(dim, key, "left").unionByName(nulls)
