"""Reading the tables of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A Parquet table of the corpus by name."""
    return spark.read.parquet(f"{path}/{name}.parquet")
