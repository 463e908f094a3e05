"""Scores by rank over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

RANGES = 64


def score_by_rank(df: DataFrame, measures: dict[str, Column], parts: int = 5) -> DataFrame:
    """Add a score from 1 to ``parts`` for each measure, the highest for the highest values.

    ``measures`` maps the name of a score to a numeric expression. With ``n`` values, of which ``b`` are
    strictly lower, the score is 1 + the whole part of ``parts * b / n``, so equal values get equal scores.
    NULL values get a NULL score and don't count.

    Equal values are counted first. Approximate quantiles then deal the distinct values to ranges of like size, each
    ranked by a task of its own after the lower ranges' totals. Only the quantiles and the value at
    which each score starts reach the driver. ``df`` is read three times, so pass a stored table.
    """
    values = {name: measure.cast("decimal(38,6)") for name, measure in measures.items()}
    shares = [i / RANGES for i in range(1, RANGES)]
    bounds = df.agg(*[F.percentile_approx(v, shares).alias(name) for name, v in values.items()]).first()
    ranged = [F.struct(F.lit(name).alias("measure"), v.alias("value"), _reached(v, bounds[name] or []).alias("range"))
              for name, v in values.items()]
    counts = (df.select(F.inline(F.array(*ranged))).where("value is not null")
              .groupBy("measure", "range", "value").agg(F.count("*").alias("n")))
    by_range = Window.partitionBy("measure").orderBy("range")
    totals = (counts.groupBy("measure", "range").agg(F.sum("n").alias("in_range"))
              .withColumn("before", F.sum("in_range").over(by_range) - F.col("in_range"))
              .withColumn("all", F.sum("in_range").over(Window.partitionBy("measure"))))
    within = F.sum("n").over(Window.partitionBy("measure", "range").orderBy("value")) - F.col("n")
    starts = (counts.withColumn("within", within).join(totals, ["measure", "range"])
              .withColumn("score", F.expr(f"{parts} * (before + within) div all"))
              .where("score > 0").groupBy("measure", "score").agg(F.min("value").alias("start")).collect())
    first = {name: {r["score"]: r["start"] for r in starts if r["measure"] == name} for name in values}
    return df.withColumns({name: _score(v, first[name]) for name, v in values.items()})


def _reached(value: Column, bounds: list) -> Column:
    """How many of the ascending bounds a value reaches."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(b) for b in sorted(set(bounds))]), lambda bound: bound <= value))


def _score(value: Column, starts: dict) -> Column:
    score = F.when(value.isNull(), F.lit(None).cast("int"))
    for level in sorted(starts, reverse=True):
        score = score.when(value >= F.lit(starts[level]), F.lit(int(level) + 1))
    return score.otherwise(F.lit(1))
