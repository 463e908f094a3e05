"""Relational building blocks shared by models and jobs.

All of them are declarative DataFrame plans.  Deduplication uses aggregates
with map-side partial aggregation, so repeated deliveries collapse before
the shuffle.  Only ``listagg`` gathers a group's values in one place, because
its result is the whole group's text; with a limit, ``first_k_per_group``
bounds what is gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def dedupe_copies(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Drop exact repeated deliveries.

    When the feed promises that rows equal in ``key`` are copies, passing the
    key makes the shuffle hash only the key columns; otherwise every column
    is compared (NULL equals NULL).
    """
    return df.dropDuplicates(list(key)) if key else df.dropDuplicates()


def latest_per_key(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """For each key the row with the greatest ``order_by`` values.

    Expressed as ``max_by`` over a struct so that Spark pre-aggregates each
    partition before the shuffle; rows that tie on ``order_by`` must be
    copies (any one is returned).
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    ordering = F.struct(*[F.col(c) for c in order_by])
    picked = (df.groupBy(*key)
              .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("_row")))
    return picked.select(*key, *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)


def listagg(value: Column | str, delimiter: str, order_by: Column | str,
            limit: int | None = None) -> Column:
    """Ordered, delimited concatenation of a group's non-null values.

    ``limit`` cuts the text before the ``limit``-th delimiter, counting
    delimiters that occur inside values too (so at most ``limit`` fields
    when values hold no delimiter).  NULL when the group has no values.
    """
    value = F.col(value) if isinstance(value, str) else value
    order_by = F.col(order_by) if isinstance(order_by, str) else order_by
    pairs = F.array_sort(F.collect_list(F.when(value.isNotNull(), F.struct(order_by.alias("k"), value.alias("v")))))
    joined = F.array_join(F.transform(pairs, lambda p: p["v"]), delimiter)
    text = F.when(F.size(pairs) > 0, joined)
    if limit is not None:
        text = F.substring_index(text, delimiter, limit)
    return text


def null_aware_not_in(df: DataFrame, column: str, values: DataFrame, values_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NOT IN the values, with SQL semantics.

    A NULL on either side makes the predicate unknown, so a single NULL among
    the values empties the result, and NULL on the left passes only an empty list.
    ``NOT IN`` itself always broadcasts the list.  An anti join on its distinct
    values doesn't need to; two one-row aggregates settle the NULLs.
    """
    return df.sparkSession.sql(
        f"""SELECT l.* FROM {{left}} l
        LEFT ANTI JOIN (SELECT DISTINCT `{values_column}` AS v FROM {{right}} WHERE `{values_column}` IS NOT NULL) r
        ON l.`{column}` = r.v
        WHERE (l.`{column}` IS NOT NULL OR (SELECT count(*) FROM {{right}}) = 0)
        AND (SELECT count_if(`{values_column}` IS NULL) FROM {{right}}) = 0""", left=df, right=values)


def bag_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose copy counts differ between two bags, with the surplus.

    Returns ``side`` ('only_a' or 'only_b'), the row's columns, and ``n``,
    the number of surplus copies on that side.  NULL compares equal to NULL
    because rows are grouped, not joined on equality.
    """
    cols = a.columns
    tagged = (a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    counts = tagged.groupBy(*cols).agg(F.sum("_a").alias("_na"), F.sum("_b").alias("_nb"))
    diff = counts.where(F.col("_na") != F.col("_nb"))
    return diff.select(
        F.when(F.col("_na") > F.col("_nb"), F.lit("only_a")).otherwise(F.lit("only_b")).alias("side"),
        *cols,
        F.abs(F.col("_na") - F.col("_nb")).cast("bigint").alias("n"))


def first_k_per_group(df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], k: int,
                      salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under a total order.

    A hot group is never sorted in one task: rows are first spread over
    ``salt_buckets`` sub-groups (by a hash of the ordering columns), each
    sub-group keeps its own first ``k``, and only those ``k * salt_buckets``
    candidates per group meet in the final ranking.  The result is exact.
    """
    from pyspark.sql import Window

    key = list(key)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salt_buckets)))
    local = Window.partitionBy(*key, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(*key).orderBy(*order)
    return (candidates.withColumn("_r", F.row_number().over(final)).where(F.col("_r") <= k)
            .drop("_salt"))
