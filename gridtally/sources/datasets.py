"""Readers for the Parquet input tables, always using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.schemas import SCHEMAS


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_dataset_stream(
    spark: SparkSession,
    input_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table `name` as they arrive in `input_dir`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)
