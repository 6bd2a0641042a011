"""Reading the event stores.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files).  The stores are read with their declared
schema, so a scan never infers types and Catalyst can prune columns and push
filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators.latest import current_rows
from clickmart.schemas import EVENT_TABLES, store_columns


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Every stored row of one table of a table folder."""
    df = spark.read.parquet(table_path(folder, table))
    if table in EVENT_TABLES:
        return df.select(*store_columns(table))
    return df


@dataclass
class EventStores:
    """The four accumulated event stores, as DataFrames of every stored row."""

    browser: DataFrame
    location: DataFrame
    device: DataFrame
    geo: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "EventStores":
        return cls(*(read_table(spark, folder, t) for t in EVENT_TABLES))

    def stored(self, table: str) -> DataFrame:
        return {
            "browser_events": self.browser,
            "location_events": self.location,
            "device_events": self.device,
            "geo_events": self.geo,
        }[table]

    def current(self, table: str, columns: list[str] | None = None) -> DataFrame:
        """Current rows of one store (see :func:`clickmart.operators.latest.current_rows`)."""
        return current_rows(self.stored(table), table, columns)
