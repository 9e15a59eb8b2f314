"""Reading the project's tables from a root folder.

Each table is a Parquet dataset ``<root>/<name>.parquet`` (a file or a folder of
files).  Only the columns a query selects are read, and filters on them reach
the scan, because everything downstream is declarative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WEATHER_TABLES = (
    "location_catalogs",
    "api_responses",
    "hourly_readings",
    "landed_readings",
    "load_ledger",
    "reading_corrections",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the project's tables under ``root``."""
    return spark.read.parquet(table_path(root, name))
