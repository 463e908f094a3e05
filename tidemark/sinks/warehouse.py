"""Publishing models as catalog tables and views.

Parquet tables cannot be changed in place, so every full build is written
to a new physical table (a *version*) and then published by pointing a
catalog view at it.  Replacing a view definition is a single catalog
operation: readers see the old version until the swap and the new one
after it, a build that fails (or is killed mid-write) leaves the published
table untouched, and views defined on the published name follow the swap.

Small bookkeeping values (for example the last applied load of an
incremental table) are stored as properties of the published view, so they
change in the same catalog operation as the data they describe.

Tables whose runs replace some of their rows are stored in *parts*, one
folder for each value of a partition column.  New parts are written to a new
folder and the catalog is pointed at them afterwards, so a run that stops leaves the old parts
in place.  :meth:`Warehouse.replace_partitions` switches the partitions of one table;
:meth:`Warehouse.publish_parts` publishes a version that shares its unchanged parts with the one before.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PROPERTY_PREFIX = "tidemark."
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class PublishError(RuntimeError):
    """A build was refused; the previously published table is unchanged."""


def _parts(files: Iterable[str], column: str) -> dict[str, str]:
    """The folder of each value of a partition column, from the encoded names of the files in them."""
    folders = {unquote(f.rsplit("/", 1)[0]) for f in files}
    return {unquote(f.rsplit(f"/{column}=", 1)[1]): f for f in folders}


def _text(value: object) -> str:
    """A value as a SQL string."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"invalid table name {name!r}")
    return name


class Warehouse:
    """A catalog database holding published models.

    ``database`` defaults to a fresh, uniquely named database so that a job
    starts from empty targets; pass a name to keep working on existing
    tables across runs.  Data lives under the database location, which on a
    cluster is the shared warehouse folder.
    """

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self.database = _check_name(database or f"tidemark_{uuid.uuid4().hex[:12]}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        self._made: set[str] = set()
        self._retired: dict[str, str] = {}

    # -- names and reads -------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_check_name(name)}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{_check_name(name)}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def schema(self, name: str) -> StructType:
        return self.read(name).schema

    def register_source(self, name: str, path: str, fmt: str = "parquet") -> DataFrame:
        """Expose files as a catalog view that lists them anew at each read (no data is copied)."""
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS SELECT * FROM {fmt}.`{path}`")
        return self.read(name)

    def properties(self, name: str) -> dict[str, str]:
        """tidemark bookkeeping properties of a published table."""
        if not self.exists(name):
            return {}
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        return {r["key"][len(PROPERTY_PREFIX):]: r["value"] for r in rows
                if r["key"].startswith(PROPERTY_PREFIX)}

    def physical_table(self, name: str) -> str | None:
        """The version table currently behind a published name."""
        return self.properties(name).get("physical")

    # -- full builds ------------------------------------------------------
    def publish(self, name: str, df: DataFrame, *, bucket_by: Sequence[str] = (), buckets: int | None = None,
                sort_by: Sequence[str] = (), partition_by: Sequence[str] = (), clustered: bool = False,
                properties: dict[str, object] | None = None,
                check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Write ``df`` as a new version and swap it in only after success.

        ``check`` runs against the stored version before the swap; raising
        there refuses the build.  ``bucket_by`` co-locates rows by key
        (joins and aggregations on the key then skip the shuffle) and
        ``sort_by`` orders rows inside every stored file.  ``clustered`` says that
        the rows already lie in partitions by bucket, as after a join with a table in the same buckets.
        """
        version = self._new_version(name)
        rows = df
        if bucket_by:
            # One task per bucket, so each bucket is written as one file.
            n_buckets = buckets or self.default_buckets()
            rows = rows if clustered else rows.repartition(n_buckets, *bucket_by)
        elif sort_by:
            # Ranges of the sort key: each file holds its own stretch of it, so range reads skip files.
            rows = rows.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        writer = rows.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            writer = writer.bucketBy(n_buckets, *bucket_by)
            if sort_by:
                writer = writer.sortBy(*sort_by)
        writer.saveAsTable(self.qualified(version))
        stored = self.read(version)
        if check is not None:
            try:
                check(stored)
            except Exception:
                self._drop_made(version)
                raise
        return self._swap(name, version, stored.columns, properties)

    def _new_version(self, name: str) -> str:
        version = f"{_check_name(name)}__v{time.strftime('%Y%m%d%H%M%S')}_{uuid.uuid4().hex[:8]}"
        self._made.add(version)
        return version

    def _swap(self, name: str, version: str, columns: Sequence[str], properties: dict[str, object] | None) -> DataFrame:
        """Point readers of ``name`` at a stored version."""
        previous = self.physical_table(name)
        props = {"physical": version, **(properties or {})}
        prop_sql = ", ".join(f"'{PROPERTY_PREFIX}{k}' = {_text(v)}" for k, v in props.items())
        chosen = ", ".join("`" + c.replace("`", "``") + "`" for c in columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} TBLPROPERTIES ({prop_sql}) "
                       f"AS SELECT {chosen} FROM {self.qualified(version)}")
        if previous and previous != version:
            # Keep one superseded version so that queries already reading it
            # can finish; the one before it goes.
            older = self._retired.get(name)
            if older:
                self._drop_made(older)
            self._retired[name] = previous
        return self.read(name)

    def publish_view(self, name: str, sql: str, *, expected: StructType | None = None,
                     properties: dict[str, object] | None = None, **sources: str) -> DataFrame:
        """Create or replace a view from SQL text; no data is copied.

        ``sources`` map ``{placeholder}`` names in ``sql`` to tables of this
        warehouse.  With ``expected``, a view whose columns or types differ
        is refused and the old definition stays.
        """
        text = sql.format(**{k: self.qualified(v) for k, v in sources.items()})
        if expected is not None:
            actual = self.spark.sql(text).schema
            if [(f.name, f.dataType) for f in actual] != [(f.name, f.dataType) for f in expected]:
                raise PublishError(f"view {name} does not match its contract: "
                                   f"{actual.simpleString()} != {expected.simpleString()}")
        props = ""
        if properties:
            props = " TBLPROPERTIES (" + ", ".join(
                f"'{PROPERTY_PREFIX}{k}' = '{v}'" for k, v in properties.items()) + ")"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)}{props} AS {text}")
        return self.read(name)

    def default_buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    # -- tables in parts ---------------------------------------------------
    def _folder(self, name: str) -> str:
        """A new folder for data of a table."""
        place = unquote(self.spark.catalog.getDatabase(self.database).locationUri)
        return f"{place}/{_check_name(name)}__parts/{uuid.uuid4().hex[:12]}"

    def write_parts(self, name: str, df: DataFrame, column: str) -> dict[str, str]:
        """Write rows by the values of ``column``; returns the new folder of each value.

        Rebalancing lets adaptive execution write small parts as one file each and split a large one over several tasks.
        """
        folder = self._folder(name)
        df.hint("rebalance", column).write.partitionBy(column).parquet(folder)
        return _parts(self.spark.read.schema(df.schema).parquet(folder).inputFiles(), column)

    def _add_parts(self, table: str, column: str, parts: dict[str, str], at_once: int = 500) -> None:
        listed = [f"PARTITION (`{column}` = {_text(v)}) LOCATION {_text(f)}" for v, f in sorted(parts.items())]
        for i in range(0, len(listed), at_once):
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD {' '.join(listed[i:i + at_once])}")

    def create_partitioned(self, name: str, schema: StructType, partition_by: Sequence[str]) -> None:
        """An empty partitioned table, if it does not exist yet."""
        if not self.exists(name):
            (self.spark.createDataFrame([], schema).write.format("parquet").option("path", self._folder(name))
             .partitionBy(*partition_by).saveAsTable(self.qualified(name)))

    def replace_partitions(self, name: str, df: DataFrame, partition_column: str,
                           replaced: Sequence[object]) -> None:
        """Replace exactly the listed partitions with the rows of ``df``, which may come from the table itself.

        The rows are stored first, then each partition is switched to its new
        folder in one catalog operation, and listed partitions without rows are dropped. A run that
        stops in between can be repeated: no partition is ever without its rows.
        """
        written = self.write_parts(name, df.select(*self.read(name).columns), partition_column)
        known = self.partitions(name, partition_column)
        self._switch(name, partition_column, {v: f for v, f in written.items() if v in known})
        self._add_parts(name, partition_column, {v: f for v, f in written.items() if v not in known})
        empty = sorted(({str(v) for v in replaced} - written.keys()) & known)
        if empty:
            specs = ", ".join(f"PARTITION (`{partition_column}` = {_text(v)})" for v in empty)
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS {specs}")

    def _switch(self, name: str, column: str, parts: dict[str, str]) -> None:
        for value, folder in sorted(parts.items()):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} PARTITION (`{column}` = {_text(value)}) "
                           f"SET LOCATION {_text(folder)}")

    def parts(self, name: str, column: str) -> dict[str, str]:
        """The folders of the published version's parts, by their value of ``column``."""
        version = self.physical_table(name)
        return _parts(self.read(version).inputFiles(), column) if version else {}

    def publish_parts(self, name: str, schema: StructType, column: str, parts: dict[str, str],
                      properties: dict[str, object] | None = None) -> DataFrame:
        """Publish a version made of stored parts; nothing is copied.

        ``schema`` includes ``column``, which readers of the published table don't see. Parts that were
        stored with fewer columns have NULL in the others.
        """
        version = self._new_version(name)
        self.create_partitioned(version, schema, [column])
        self._add_parts(version, column, parts)
        return self._swap(name, version, [c for c in schema.names if c != column], properties)

    def partitions(self, name: str, column: str) -> set[str]:
        """Values of ``column`` that have a partition (catalog metadata, no data read)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()
        prefix = f"{column}="
        return {unquote(part[len(prefix):]) for r in rows for part in r[0].split("/") if part.startswith(prefix)}

    def set_properties(self, name: str, properties: dict[str, object]) -> None:
        props = ", ".join(f"'{PROPERTY_PREFIX}{k}' = {_text(v)}" for k, v in properties.items())
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ({props})")

    # -- housekeeping -----------------------------------------------------
    def _drop_made(self, version: str) -> None:
        """Drop a version table, but only one this object created itself."""
        if version in self._made:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(version)}")
            self._made.discard(version)
