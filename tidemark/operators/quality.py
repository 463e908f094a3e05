"""Data tests, contracts and freshness.

A data test is a DataFrame of failing rows; it passes when empty.  Tests
are cheap to combine: each is a filter, an aggregate or an anti join over a
model, and stored failure tables are counted from their files' metadata.

A contract declares a model's columns, types and constraints.  Enforcing
it before a publish means the previous table survives a violation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tidemark.functions.dates import naive_ts
from tidemark.sinks.warehouse import PublishError


class ContractError(PublishError):
    """A model breaks its contract; it is not published.

    ``violations`` counts the rows that break each rule, by rule.
    """

    def __init__(self, message: str, violations: dict[str, int] | None = None):
        super().__init__(message)
        self.violations = violations or {}


class DataTestFailure(RuntimeError):
    """At least one data test failed (results attached)."""

    def __init__(self, results: DataFrame, failed: list[str]):
        self.results, self.failed = results, failed
        super().__init__(f"data tests failed: {failed}")


# -- data tests -------------------------------------------------------------------
def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def not_null_failures(df: DataFrame, columns: Sequence[str] | str) -> DataFrame:
    """Rows where any of the columns is NULL."""
    return df.where(_any_null([columns] if isinstance(columns, str) else columns))


def accepted_values_rows(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Rows whose non-null value is outside the list (compared exactly)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))


def accepted_values_failures(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Distinct non-null values outside the list, with their row counts."""
    return accepted_values_rows(df, column, values).groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null key matches no parent key."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


@dataclass
class DataTest:
    """A named test: its failing rows and how failures are counted."""

    name: str
    failing: DataFrame


def run_tests(spark: SparkSession, tests: Sequence[DataTest], warehouse=None, prefix: str = "dq_",
              fail_on_error: bool = False, parallel: int = 4) -> DataFrame:
    """Run tests; with a warehouse, store each test's failing rows as its own table.

    Returns ``test_name, failures, status``.  Stored tables replace earlier
    ones of the same test; counts are taken from the stored tables.  Tests
    are independent jobs, submitted ``parallel`` at a time so that small
    ones share the cluster instead of queueing.
    """
    from concurrent.futures import ThreadPoolExecutor

    def one(test: DataTest):
        if warehouse is not None:
            table = prefix + "".join(ch if ch.isalnum() else "_" for ch in test.name)
            n = warehouse.publish(table, test.failing).count()
        else:
            n = test.failing.count()
        return test.name, n, "pass" if n == 0 else "fail"

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(one, tests))
    out = spark.createDataFrame(results, "test_name string, failures bigint, status string")
    failed = [name for name, n, _ in results if n]
    if fail_on_error and failed:
        raise DataTestFailure(out, failed)
    return out


# -- contracts --------------------------------------------------------------------
@dataclass
class Contract:
    """Declared columns (in order, with types) and constraints of a model.

    The constraints are those of a relational table: no NULL in ``not_null`` columns, a unique
    and complete ``primary_key``, ``unique`` column lists without repeated values (rows
    with a NULL among them pass), and named ``checks`` that are not false.
    """

    columns: StructType | None = None
    not_null: Sequence[str] = ()
    primary_key: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()
    checks: dict[str, Column] = field(default_factory=dict)

    def enforce_columns(self, df: DataFrame) -> DataFrame:
        """The model with its columns in declared order, or a ContractError."""
        declared = {f.name: f.dataType for f in self.columns}
        actual = {f.name: f.dataType for f in df.schema}
        missing = [c for c in declared if c not in actual]
        extra = [c for c in actual if c not in declared]
        mistyped = [f"{c}: {actual[c].simpleString()} != {declared[c].simpleString()}"
                    for c in declared if c in actual and actual[c] != declared[c]]
        if missing or extra or mistyped:
            raise ContractError(f"contract mismatch: missing {missing}, extra {extra}, mistyped {mistyped}")
        return df.select(*[F.col(c) for c in declared])

    def rules(self) -> list[str]:
        """The names under which broken rules are reported."""
        return [*(["not_null"] if self.not_null else []), *(["primary_key"] if self.primary_key else []),
                *(f"unique({', '.join(u)})" for u in self.unique), *(f"check({c})" for c in self.checks)]

    def violations(self, df: DataFrame) -> dict[str, int]:
        """How many rows break each rule, zero included.

        One aggregate covers all rules on single rows, and each key adds one by that key. A
        key's rows are counted before they are shuffled, so a value that many rows share costs no more than any other.
        """
        def broken(rows: Column) -> Column:
            return F.coalesce(F.sum(F.when(rows, 1)), F.lit(0)).cast("bigint")

        single = {f"check({name})": ~rule for name, rule in self.checks.items()}
        if self.not_null:
            single["not_null"] = _any_null(self.not_null)
        parts = [df.agg(*[broken(c).alias(name) for name, c in single.items()])] if single else []
        for name, key, nulls_pass in [*([("primary_key", self.primary_key, False)] if self.primary_key else []),
                                      *((f"unique({', '.join(u)})", u, True) for u in self.unique)]:
            missing = _any_null(key)
            rows = df.where(~missing) if nulls_pass else df
            counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
            bad = F.when(missing | (F.col("_rows") > 1), F.col("_rows"))
            parts.append(counts.agg(F.coalesce(F.sum(bad), F.lit(0)).alias(name)))
        found = {}
        for part in parts:
            found |= part.first().asDict()
        return {rule: found[rule] for rule in self.rules()}

    def check(self, df: DataFrame) -> None:
        """Raise when the stored model breaks a rule."""
        broken = self.violations(df)
        if any(broken.values()):
            raise ContractError(f"broken rules, with the number of rows: { {r: n for r, n in broken.items() if n} }", broken)


def _any_null(columns: Sequence[str]) -> Column:
    found = F.lit(False)
    for c in columns:
        found = found | F.col(c).isNull()
    return found


def key_violations(df: DataFrame, key: str, fail: bool = False) -> DataFrame:
    """Primary-key violations: NULL keys (one row with their count) and repeated keys.

    Returns ``kind, key_value, occurrences``; with ``fail`` a violation raises.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    out = counts.where(F.col(key).isNull() | (F.col("occurrences") > 1)).select(
        F.when(F.col(key).isNull(), F.lit("null_key")).otherwise(F.lit("duplicate_key")).alias("kind"),
        F.col(key).alias("key_value"), F.col("occurrences").cast("bigint").alias("occurrences"))
    if fail and out.limit(1).count():
        raise ContractError(f"key {key} is violated")
    return out


def check_rule_failures(df: DataFrame, rule: str, condition: Column) -> DataFrame:
    """Rows for which a check is false (unknown passes)."""
    return df.where(F.coalesce(~condition, F.lit(False))).withColumn("rule", F.lit(rule))


def foreign_key_failures(df: DataFrame, rule: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows whose non-null reference matches no parent (a NULL reference passes)."""
    return relationship_failures(df, column, parent, parent_column).withColumn("rule", F.lit(rule))


# -- freshness --------------------------------------------------------------------
def newest_files(df: DataFrame) -> DataFrame:
    """When the newest of the files behind a table was last modified, as ``max_loaded_at`` in the session's time zone.

    For sources that don't say when they were loaded. Reads no column.
    """
    return df.select(F.col("_metadata.file_modification_time").alias("modified")).agg(
        F.max("modified").cast("timestamp_ntz").alias("max_loaded_at"))


def freshness(spark: SparkSession, sources: dict[str, tuple[DataFrame, str | None]], as_of: dt.datetime,
              warn_after: dt.timedelta, error_after: dt.timedelta) -> DataFrame:
    """Grade each source by the age of its newest load time.

    One aggregate per source over its load-time column only; a source without one is as old as its newest file. ``status`` is
    'error' past ``error_after``, 'warn' past ``warn_after``, else 'pass'.
    """
    frames = [(df.agg(F.max(column).alias("max_loaded_at")) if column else newest_files(df))
              .select(F.lit(name).alias("source_name"), "max_loaded_at")
              for name, (df, column) in sources.items()]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), naive_ts(as_of))
    status = (F.when(age > int(error_after.total_seconds()), "error")
              .when(age > int(warn_after.total_seconds()), "warn").otherwise("pass"))
    return union.select("source_name", "max_loaded_at", age.cast("bigint").alias("age_seconds"),
                        status.alias("status"))
