"""Reading the corpus tables and writing intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from fleetwise.session import new_output_dir
from fleetwise.sources.tables import table_path

_kept: dict[str, object] = {}


def kept_by_worker[T](name: str, make: Callable[[], T]) -> T:
    """The object of this name that a Python worker keeps from task to task.

    Spark reuses its workers for later steps. Only the object asked for last is kept, so
    that a step does not hold the memory of an earlier one besides its own.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet in the shared work folder and read it back.

    Later steps then read the written rows instead of computing them again, and
    a lost executor costs only the tasks it was running.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def blocks(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Each batch in blocks of at most `rows` rows, so that a task holds the results of one block only."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]
