"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded position reports: the ten canonical columns plus feed columns."""
    return read_table(spark, tables_dir, "positions")
