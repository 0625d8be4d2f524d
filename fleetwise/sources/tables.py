"""Table scans and appends with the declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetwise.schema import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """A name -> DataFrame mapping of the named tables under root."""
    return {n: read_table(spark, root, n) for n in names}


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at path, or None if it is missing or has no files yet; other faults are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table folder."""
    df.write.mode("append").parquet(path)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each table as a temporary view under its own name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
