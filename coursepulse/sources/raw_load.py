"""Load raw extracts into typed tables, setting aside rows that do not fit.

Each extract is read as delivered and every column is converted to its declared
type. A row is quarantined only when some non-NULL value cannot be held in its
declared type unchanged (49.999 with two places, 2023 as a date), when its number
of CSV fields differs from the header's, or when a declared column is missing.
Every other row is written as it is: NULLs, copies, out-of-range values and odd
spellings are kept for the validation checks to report. Quarantined rows keep
their raw text: the line of a CSV file, or else JSON. Outputs are replaced on
every run, never appended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse import schemas
from coursepulse.sources.csv_export import READ_OPTIONS, unmarked

_MALFORMED = "_malformed_record"


def read_raw(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        # Every field as text; the declared types are applied below. Records with more or
        # fewer fields than the header keep their raw line.
        names = spark.read.options(**READ_OPTIONS).option("inferSchema", False).csv(path).columns
        fields = T.StructType([T.StructField(c, T.StringType()) for c in [*names, _MALFORMED]])
        raw = (spark.read.schema(fields).options(**READ_OPTIONS)
               .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _MALFORMED).csv(path))
        return raw.select(*[unmarked(c) for c in names], _MALFORMED)
    raise ValueError(f"unsupported format {fmt!r}")


def _unchanged(source: Column, converted: Column, kind: T.DataType) -> Column:
    """Whether a text still says the same after conversion to ``kind``."""
    if isinstance(kind, T.DecimalType):
        exact = source.try_cast(T.DecimalType(38, 18))
        return exact.isNotNull() & (exact == converted)
    if isinstance(kind, T.DateType):
        return F.date_format(converted, "yyyy-MM-dd") == F.trim(source)
    return converted.isNotNull()


def split_typed(raw: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined rows with raw_text and reason) of one extract."""
    schema = schemas.TABLES[name]
    columns = [c for c in raw.columns if c != _MALFORMED]
    present = set(columns)
    typed_cols, problems = [], []
    for field in schema.fields:
        if field.name not in present:
            typed_cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            problems.append(F.lit(f"missing column {field.name}"))
            continue
        source = F.col(field.name)
        if raw.schema[field.name].dataType == field.dataType:
            typed_cols.append(source)  # nothing to convert, so nothing that may not fit
            continue
        converted = source.try_cast(field.dataType)
        typed_cols.append(converted.alias(field.name))
        kept = converted.isNotNull()
        if isinstance(raw.schema[field.name].dataType, T.StringType):
            kept = F.coalesce(_unchanged(source, converted, field.dataType), F.lit(False))
        problems.append(F.when(source.isNotNull() & ~kept,
                               F.lit(f"{field.name} does not fit {field.dataType.simpleString()}")))
    raw_text = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]))
    if _MALFORMED in raw.columns:
        problems = [F.when(F.col(_MALFORMED).isNotNull(), F.lit("the number of fields differs from the header's")),
                    *[F.when(F.col(_MALFORMED).isNull(), p) for p in problems]]
        raw_text = F.coalesce(F.col(_MALFORMED), raw_text)
    reason = F.concat_ws("; ", *problems)
    checked = raw.select(*typed_cols, reason.alias("_reason"), raw_text.alias("raw_text"))
    good = checked.where(F.col("_reason") == "").select(*[f.name for f in schema.fields])
    bad = checked.where(F.col("_reason") != "").select(
        F.lit(name).alias("table_name"), "raw_text", F.col("_reason").alias("reason"))
    return good, bad


def _summary(df: DataFrame, prefix: str, content: bool = False) -> DataFrame:
    measures = [F.count(F.lit(1)).alias(prefix)]
    if content:
        nulls = [F.count_if(F.col(c).isNull()) for c in df.columns]
        texts = [F.coalesce(F.sum(F.length(c)), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
        measures += [reduce(Column.__add__, nulls).alias("null_values"), reduce(Column.__add__, texts).alias("text_length")]
    return df.agg(*measures).withColumn("_k", F.lit(1))


def load_raw_tables(spark: SparkSession, in_dir: str, out_dir: str, fmt: str = "parquet",
                    names=tuple(schemas.TABLES), content: bool = False) -> DataFrame:
    """Load every extract of ``in_dir`` (``<table>.parquet`` or ``<table>.csv``) into
    ``out_dir/typed/<table>`` and ``out_dir/quarantine/<table>``; return per-table counts.

    ``content`` adds the NULLs and the total text length of the written rows, which
    a sender can compare with its own. Rows read are counted in the extract itself, so
    a row that is neither written nor quarantined shows.
    """
    rows = []
    for name in names:
        raw = read_raw(spark, f"{in_dir.rstrip('/')}/{name}.{fmt}", fmt)
        good, bad = split_typed(raw, name)
        typed_path = f"{out_dir}/typed/{name}"
        quarantine_path = f"{out_dir}/quarantine/{name}"
        good.write.mode("overwrite").parquet(typed_path)
        bad.write.mode("overwrite").parquet(quarantine_path)
        written = _summary(spark.read.parquet(typed_path), "rows_written", content)
        held = _summary(spark.read.parquet(quarantine_path), "rows_quarantined")
        extra = ["null_values", "text_length"] if content else []
        rows.append(_summary(raw, "rows_read").join(written, "_k").join(held, "_k").select(
            F.lit(name).alias("table_name"), "rows_read", "rows_written", "rows_quarantined", *extra))
    return reduce(DataFrame.unionByName, rows)


# DuckDB statement of the counts for Parquet extracts, where every value fits.
LOAD_RAW_TABLES_SQL = """
SELECT 'courses' AS table_name, count(*) AS rows_read, count(*) AS rows_written, 0 AS rows_quarantined FROM courses
UNION ALL SELECT 'customers', count(*), count(*), 0 FROM customers
UNION ALL SELECT 'purchases', count(*), count(*), 0 FROM purchases
UNION ALL SELECT 'assessments', count(*), count(*), 0 FROM assessments
UNION ALL SELECT 'logins', count(*), count(*), 0 FROM logins
"""
