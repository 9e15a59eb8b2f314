"""Running SQL text against a DataFrame, which the statement sees as ``df``."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame


def run_sql(df: DataFrame, sql_text: str, view: str = "df") -> DataFrame:
    """Run ``sql_text`` (Spark SQL) with ``df`` registered as the temporary view ``view``.

    The text is passed unchanged, so line comments and line breaks keep their meaning.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql_text)


def packaged_sql(name: str) -> str:
    """The text of a SQL file shipped in ``skyledger/operators/sql_files``."""
    return resources.files("skyledger.operators").joinpath("sql_files", name).read_text()
