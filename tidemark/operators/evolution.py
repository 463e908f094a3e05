"""Schema change policies for incremental loads.

When a batch's columns differ from the stored table's, the policy decides:

* ``ignore``: keep the table's columns; the batch contributes only those
  (NULL where it lacks one) and its extra columns are dropped.
* ``fail``: refuse the batch; the table stays as it was.
* ``append_new_columns``: add the batch's new columns (NULL for older rows);
  stored columns the batch lacks stay and are NULL for its rows.
* ``sync_all_columns``: the table's columns become the batch's: new ones are
  added, missing ones are dropped together with their data.

:func:`evolve_columns` is the rule on column lists; :func:`align` applies
one batch to a stored DataFrame.  :func:`plan_batches` replays the rule over
an ordered list of batch column sets (metadata only) so that a backlog of
batches can be loaded in one pass: each value survives exactly when the
batch-by-batch loads would have kept it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

POLICIES = ("ignore", "fail", "append_new_columns", "sync_all_columns")


class SchemaChangeError(RuntimeError):
    """A batch was refused under the ``fail`` policy."""

    def __init__(self, added: Sequence[str], removed: Sequence[str]):
        self.added, self.removed = list(added), list(removed)
        super().__init__(f"batch columns differ from the stored table: new {self.added}, missing {self.removed}")


def evolve_columns(stored: Sequence[str], batch: Sequence[str], policy: str) -> list[str]:
    """The table's columns after loading a batch with ``batch`` columns."""
    if policy not in POLICIES:
        raise ValueError(f"unknown schema change policy {policy!r}")
    stored, batch = list(stored), list(batch)
    added = [c for c in batch if c not in stored]
    removed = [c for c in stored if c not in batch]
    if policy == "ignore":
        return stored
    if policy == "fail":
        if added or removed:
            raise SchemaChangeError(added, removed)
        return stored
    if policy == "append_new_columns":
        return stored + added
    return [c for c in stored if c in batch] + added


def align(target: DataFrame | None, batch: DataFrame, policy: str) -> tuple[DataFrame | None, DataFrame]:
    """Reshape the stored table and the batch to the evolved columns."""
    if target is None:
        return None, batch
    columns = evolve_columns(target.columns, batch.columns, policy)
    types = {f.name: f.dataType for f in [*target.schema, *batch.schema]}

    def shape(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in columns])

    return shape(target), shape(batch)


@dataclass
class BatchPlan:
    """Outcome of loading ordered batches: accepted batches and surviving columns."""

    columns: list[str]
    accepted: list[str]
    keep_from: dict[str, int]
    refused: str | None = None
    error: SchemaChangeError | None = None

    def value(self, column: str, batch_index) -> F.Column:
        """``column``'s value for a row of the batch at ``batch_index`` (a Column)."""
        return F.when(batch_index >= F.lit(self.keep_from[column]), F.col(column))


def plan_batches(batches: Sequence[tuple[str, Sequence[str]]], policy: str) -> BatchPlan:
    """Replay the policy over ``(batch_name, columns)`` in load order.

    ``keep_from[c]`` is the first batch index whose rows still hold a value
    for ``c`` at the end (earlier values were dropped by a sync).  Under
    ``fail`` the replay stops at the first refused batch.
    """
    columns: list[str] | None = None
    accepted: list[str] = []
    keep_from: dict[str, int] = {}
    for i, (name, cols) in enumerate(batches):
        if columns is None:
            columns = list(cols)
            keep_from = {c: 0 for c in columns}
        else:
            try:
                new_columns = evolve_columns(columns, cols, policy)
            except SchemaChangeError as err:
                return BatchPlan(columns, accepted, keep_from, name, err)
            for c in columns:
                if c not in new_columns:
                    keep_from.pop(c, None)
            for c in new_columns:
                if c not in keep_from:
                    keep_from[c] = i
            columns = new_columns
        accepted.append(name)
    return BatchPlan(columns or [], accepted, keep_from)
