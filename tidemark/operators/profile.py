"""What the columns of a table hold, and how many rows arrive each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from tidemark.functions.hashing import HASH_TIME_FORMAT


def _text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.date_format(value, HASH_TIME_FORMAT)
    return value.cast("string")


def _distinct(column: str, registers: int) -> Column:
    """The estimated number of non-NULL values, from their hashes ('' is a value too)."""
    hashes = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashes, registers)), F.lit(0))


def profile_columns(df: DataFrame, registers: int = 14) -> DataFrame:
    """One row per column: rows, NULLs, distinct values and range, from one aggregate over the table.

    ``distinct_values`` is estimated by a sketch of 2 ** ``registers`` cells, within about 1 % for 14. The other figures are
    exact. ``min_value`` and ``max_value`` are text, and NULL if the column holds only NULLs.
    """
    fields = df.schema.fields
    measured = df.select(*[F.col(f"`{f.name}`").alias(f"c{i}") for i, f in enumerate(fields)]).agg(*[F.struct(
        F.lit(f.name).alias("column_name"), F.count("*").alias("n_rows"),
        (F.count("*") - F.count(f"c{i}")).alias("nulls"),
        _distinct(f"c{i}", registers).alias("distinct_values"),
        _text(F.min(f"c{i}"), f.dataType).alias("min_value"), _text(F.max(f"c{i}"), f.dataType).alias("max_value"),
    ).alias(f"c{i}") for i, f in enumerate(fields)])
    return measured.select(F.inline(F.array(*measured.columns)))


def daily_volume(df: DataFrame, time_column: str) -> DataFrame:
    """``(day, n_rows)`` for every day from the first with rows to the last, also those without rows."""
    counts = (df.select(F.to_date(time_column).alias("day")).where("day is not null")
              .groupBy("day").agg(F.count("*").alias("n_rows")))
    following = F.lead("day").over(Window.orderBy("day"))
    until = F.coalesce(F.date_sub("next", 1), "day")
    return (counts.withColumn("next", following)
            .select(F.col("day").alias("given"), "n_rows", F.explode(F.sequence("day", until)).alias("day"))
            .select("day", F.when(F.col("day") == F.col("given"), F.col("n_rows")).otherwise(0).alias("n_rows")))


def volume_anomalies(daily: DataFrame, days: int = 28, spreads: int = 3) -> DataFrame:
    """Days with far more or far fewer rows than the ``days`` before: more than ``spreads`` standard deviations off their mean.

    ``daily`` has a row for every day of each ``source_name``. The comparison uses whole numbers, so a
    difference of exactly the limit passes. A source's first ``days`` days are too early to judge.
    """
    before = Window.partitionBy("source_name").orderBy("day").rowsBetween(-days, -1)
    n = F.col("n_rows").cast("decimal(18,0)")
    known = daily.withColumns({"_days": F.count("*").over(before), "_sum": F.sum(n).over(before).cast("decimal(18,0)"),
                               "_squares": F.sum((n * n).cast("decimal(34,0)")).over(before).cast("decimal(36,0)")})
    judged = F.col("_days") == days
    # Both sides are multiplied by the number of days, squared where roots would be.
    variance = (F.lit(days) * F.col("_squares") - F.col("_sum") * F.col("_sum")).cast("decimal(38,0)")
    off = (F.lit(days) * n - F.col("_sum")).cast("decimal(19,0)")
    return known.select(
        "source_name", "day", "n_rows",
        F.when(judged, F.col("_sum").cast("double") / days).alias("expected"),
        F.when(judged, F.sqrt(variance.cast("double")) / days).alias("spread"),
        F.when(~judged, "too_early").when(off * off > F.lit(spreads * spreads) * variance, "anomaly")
        .otherwise("pass").alias("status"))
