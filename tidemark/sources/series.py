"""Integer series and calendar spines, computed inside the plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F


def generate_series(spark: SparkSession, upper: int, name: str = "n") -> DataFrame:
    """Integers 1 to ``upper``, generated in parallel by ``spark.range``."""
    return spark.range(1, int(upper) + 1).select(F.col("id").alias(name))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, part: str = "day",
               name: str = "day") -> DataFrame:
    """One row per ``part`` period starting in ``[start, end)``, generated in parallel."""
    if part == "day":
        n = (end - start).days
        return spark.range(max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))
    if part == "week":
        n = -(-(end - start).days // 7)
        return spark.range(max(n, 0)).select(F.date_add(F.lit(start), (F.col("id") * 7).cast("int")).alias(name))
    if part == "month":
        n = (end.year - start.year) * 12 + end.month - start.month + (1 if end.day > start.day else 0)
        days = spark.range(max(n, 0)).select(F.add_months(F.lit(start), F.col("id").cast("int")).alias(name))
        return days.where(F.col(name) < F.lit(end))
    raise ValueError(f"unsupported date part {part!r}")
