"""Reading the Parquet tables of a table folder (one ``<name>.parquet`` each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``table_dir``; Catalyst prunes and pushes down."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")
