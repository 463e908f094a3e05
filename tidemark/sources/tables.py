"""Reading source tables.

Sources are Parquet datasets named ``<folder>/<name>.parquet``.  Reading is
lazy: Catalyst prunes columns and pushes filters into the scan, so callers
select and filter freely after ``read_table``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = ("shoppers", "shopper_changes", "order_loads", "order_payments",
               "site_events", "export_lines")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class ShopSources:
    """The raw inputs of the shop warehouse, read from one folder."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SHOP_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def all(self) -> dict[str, DataFrame]:
        return {name: read_table(self.spark, self.folder, name) for name in SHOP_TABLES}
