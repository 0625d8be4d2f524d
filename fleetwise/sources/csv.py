"""CSV sink and source that round-trip every value, nulls and line breaks included.

Writing: a header line, fields quoted only when needed with inner quotes
doubled, no whitespace trimming (Spark trims on write by default), a null
written as an empty unquoted field and an empty string as "".

Reading: the same options with ``multiLine`` on, because quoted fields may
hold line breaks; that makes each file one split, so exports are written as
many part files to keep reads parallel. Reading with a declared schema puts
lines whose fields do not parse in a separate rejected set instead of failing
or silently nulling them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write df as a CSV folder with a header line."""
    df.write.mode("overwrite").options(**_COMMON).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder with every field as a string."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    mark = _empty_mark()
    opts = dict(_COMMON, multiLine="true", emptyValue=mark)
    return _unmark(spark.read.options(**opts).schema(schema).csv(path), schema, mark)


def _empty_mark() -> str:
    """What a quoted empty field reads as until it is turned back into "".

    It tells such a field from an unquoted one, a null. Made anew for each read, so no stored value equals it.
    """
    return uuid.uuid4().hex


def _unmark(df: DataFrame, schema: T.StructType, mark: str) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and f.name in schema.fieldNames():
            cols.append(F.when(F.col(f.name) == mark, F.lit("")).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, work: str) -> tuple[DataFrame, DataFrame]:
    """(parsed rows with the declared types, rejected rows with their raw ``line``).

    The parse is written once to ``work`` and both results are read from
    there: Spark refuses a raw CSV scan whose only needed column is the
    corrupt-record column, which a count of either result would otherwise be.
    """
    with_bad = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    mark = _empty_mark()
    opts = dict(_COMMON, multiLine="true", emptyValue=mark, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT)
    raw = _unmark(spark.read.options(**opts).schema(with_bad).csv(path), schema, mark)
    raw.write.mode("overwrite").parquet(work)
    parsed = spark.read.parquet(work)
    good = parsed.where(F.col(CORRUPT).isNull()).select(*[f.name for f in schema.fields])
    bad = parsed.where(F.col(CORRUPT).isNotNull()).withColumnRenamed(CORRUPT, "line")
    return good, bad
