"""Declared-schema reads of the source and dimension tables.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``. Reads pass
the declared schema, so a file whose types drifted fails at the scan instead of changing a
join silently, and Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finmart.operators.quality import require_columns
from finmart.schemas import REQUIRED_COLUMNS, SOURCES


def table_location(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table of a source folder with its declared schema; refuse when a required
    column is absent."""
    schema = SOURCES.get(name)
    stored = spark.read.parquet(table_location(source_dir, name))
    if schema is None:
        return stored
    # a declared column that the files lack would read as nulls without an error
    require_columns(stored, REQUIRED_COLUMNS.get(name, ()), name)
    return spark.read.schema(schema).parquet(table_location(source_dir, name))


def read_schema_only(spark: SparkSession, source_dir: str, name: str):
    """The schema as stored in the files (no declared schema), for column checks."""
    return spark.read.parquet(table_location(source_dir, name)).schema


class Tables:
    """Lazy accessor for the tables of one source folder: ``Tables(spark, dir).docreceber``."""

    def __init__(self, spark: SparkSession, source_dir: str,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "source_dir", "overrides", "raw"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.source_dir, name)

    def raw(self, name: str) -> DataFrame:
        """A table with the column names and types its files carry (no declared schema),
        for tables whose column names vary between installations."""
        if name in self.overrides:
            return self.overrides[name]
        return self.spark.read.parquet(table_location(self.source_dir, name))

    def replacing(self, name: str, df: DataFrame) -> "Tables":
        """The same folder with one table replaced by ``df`` (a stream batch, a subset)."""
        return Tables(self.spark, self.source_dir, {**self.overrides, name: df})

