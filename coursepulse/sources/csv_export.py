"""Headered CSV export that keeps every value exact.

Each record is put together as a finished line by built-in string functions and
written as text, because Spark's CSV writer cannot tell NULL from empty text and
changes values that hold a separator once its own quoting is off. NULL is an
empty unquoted field and empty text a quoted one. Inner quotes are doubled,
spaces and line breaks stay, dates are ISO and decimals keep their declared places.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text that must be quoted to be read back as one field: separators, quotes, line breaks, or nothing.
NEEDS_QUOTES = r'[,"\r\n]|^$'


def _field(field: T.StructField, quote_all: bool) -> Column:
    value = F.col(f"`{field.name}`")
    value = F.date_format(value, "yyyy-MM-dd") if isinstance(field.dataType, T.DateType) else value.cast("string")
    # Only text can hold quotes of its own.
    inner = F.replace(value, F.lit('"'), F.lit('""')) if isinstance(field.dataType, T.StringType) else value
    quoted = F.concat(F.lit('"'), inner, F.lit('"'))
    if not quote_all:
        quoted = F.when(value.rlike(NEEDS_QUOTES), quoted).otherwise(value)
    return F.coalesce(quoted, F.lit(""))


def csv_header(df: DataFrame, quote_all: bool = True) -> str:
    """The header line of ``df``, without its line feed."""
    names = [c.replace('"', '""') for c in df.columns]
    return ",".join(f'"{c}"' if quote_all or set(c) & set(',"\r\n') else c for c in names)


def csv_lines(df: DataFrame, quote_all: bool = True) -> DataFrame:
    """One finished CSV record per row, in column ``value``, without its line feed."""
    return df.select(F.concat_ws(",", *[_field(f, quote_all) for f in df.schema.fields]).alias("value"))


def _headed(header: str):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"value": pa.array([header])})
        for batch in batches:  # the same schema as the header's, whatever nullability Spark declares
            yield pa.record_batch({"value": batch.column(0).cast(pa.string())})
    return add


def write_lines(lines: DataFrame, header: str, path: str) -> None:
    """Write finished records to ``path`` (replacing earlier output), the header first in each file."""
    spark = lines.sparkSession
    lines.mapInArrow(_headed(header), "value string").write.mode("overwrite").option("lineSep", "\n").text(path)
    # The text writer names its files .txt; give those just written the name of what they hold.
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("part-") and name.endswith(".txt"):
            fs.rename(status.getPath(), spark._jvm.org.apache.hadoop.fs.Path(folder, f"{name[:-4]}.csv"))


def export_csv(df: DataFrame, path: str, quote_all: bool = True) -> None:
    """Write ``df`` to ``path`` (replacing earlier output) as UTF-8 CSV with a header in each file."""
    write_lines(csv_lines(df, quote_all), csv_header(df, quote_all), path)


# Stand-in for a quoted empty field while reading, so it is not taken for NULL.
EMPTY_MARK = "\u0001empty\u0001"
READ_OPTIONS = {
    "header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": EMPTY_MARK,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}


def unmarked(name: str) -> Column:
    """A text column read with ``READ_OPTIONS``, its empty texts restored."""
    return F.when(F.col(f"`{name}`") == EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{name}`")).alias(name)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a file written by :func:`export_csv` back with the given schema."""
    raw = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return raw.select(*[unmarked(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                        for f in schema.fields])


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as ``<out_dir>/<name>.csv``, quoting only where needed.

    Returns per table the records written and the bytes of one header and all records.
    """
    counts = []
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}.csv"
        export_csv(df, path, quote_all=False)
        header = len(csv_header(df, quote_all=False).encode()) + 1
        counts.append(csv_lines(df, quote_all=False).agg(
            F.count(F.lit(1)).alias("rows_written"),
            (F.coalesce(F.sum(F.octet_length("value") + 1), F.lit(0)) + header).cast("long").alias("bytes"),
        ).select(F.lit(name).alias("table_name"), "rows_written", "bytes"))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result
