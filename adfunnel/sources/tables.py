"""Scans of the stored tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adfunnel.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan a Parquet table with a declared schema (no inference, no merging)."""
    return spark.read.schema(schema).parquet(path)


def table_path(base_dir: str, name: str) -> str:
    """Where a named source table lives below a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known source tables below ``base_dir`` by name."""
    return read_table(spark, table_path(base_dir, name), TABLE_SCHEMAS[name])


def ad_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "ad_events")


def event_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "event_posts")


def hourly_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "hourly_store")


def daily_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "daily_store")


def alert_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "alert_log")
