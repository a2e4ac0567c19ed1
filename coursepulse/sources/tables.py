"""Typed access to the platform tables stored as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from coursepulse import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema (never inferred)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


class PlatformTables:
    """The five extracts of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def courses(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "courses")

    @cached_property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "customers")

    @cached_property
    def purchases(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "purchases")

    @cached_property
    def assessments(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "assessments")

    @cached_property
    def logins(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "logins")
