"""Loading CSV seed files with Spark's CSV reader.

Types are inferred, but per-column overrides are merged into the schema
*before* the data is read, so text that looks numeric or boolean (``0007``,
``true``) keeps its exact text.  Timestamps come out zone-naive with their
microseconds, a byte-order mark before the header is dropped from the first
column name, and a header-only seed loads as zero rows with its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DataType, StructField, StructType, TimestampType

BOM = "﻿"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


class SeedError(ValueError):
    """A seed file does not match its declared layout."""


def _options(sep: str) -> dict:
    return {"header": "true", "sep": sep, "quote": '"', "escape": '"', "timestampFormat": TIMESTAMP_FORMAT,
            "timestampNTZFormat": TIMESTAMP_FORMAT, "mode": "FAILFAST"}


def infer_seed_schema(spark: SparkSession, path: str, sep: str = ",",
                      column_types: dict[str, str] | None = None) -> StructType:
    """The seed's inferred schema with the overrides merged in."""
    inferred = (spark.read.options(**_options(sep)).option("inferSchema", "true")
                .option("preferDate", "true").csv(path).schema)
    overrides = {k: DataType.fromDDL(v) for k, v in (column_types or {}).items()}
    fields = []
    for f in inferred:
        name = f.name.lstrip(BOM)
        data_type = overrides.get(name, f.dataType)
        fields.append(StructField(f.name, data_type, True))
    unknown = set(overrides) - {f.name.lstrip(BOM) for f in inferred}
    if unknown:
        raise SeedError(f"type overrides name columns the seed lacks: {sorted(unknown)}")
    return StructType(fields)


def read_seed(spark: SparkSession, path: str, column_types: dict[str, str] | None = None, sep: str = ",",
              expected_columns: list[str] | None = None) -> DataFrame:
    """A CSV seed as a DataFrame.

    ``expected_columns`` guards against a wrong delimiter: with the wrong
    one the header reads as a single wide column, which is refused.
    """
    schema = infer_seed_schema(spark, path, sep, column_types)
    names = [f.name.lstrip(BOM) for f in schema]
    if expected_columns is not None and names[:len(expected_columns)] != list(expected_columns):
        raise SeedError(f"seed header {names} does not split into {expected_columns} with {sep!r}")
    if len(names) == 1 and sep not in names[0] and any(d in names[0] for d in (",", ";", "|", "\t")):
        raise SeedError(f"seed header {names[0]!r} looks delimited by something other than {sep!r}")
    df = spark.read.options(**_options(sep)).schema(schema).csv(path)
    out = []
    for f, name in zip(schema, names):
        col = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampType):
            col = col.cast("timestamp_ntz")
        out.append(col.alias(name))
    return df.select(*out)
