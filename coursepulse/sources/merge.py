"""Keyed merge (upsert) of extracts into a Parquet table.

The table is cut into buckets by a hash of its key. A merge writes one numbered
version that holds only the buckets it changed, so a small extract costs a few
buckets and not the table; the current rows of a bucket lie in the newest version
that has it. A version counts once Spark has written its ``_SUCCESS`` marker, so a
merge that stops half way leaves the table as it was. Merging an extract that
changes nothing writes nothing, so reruns are no-ops, and the result does not depend
on how extracts are split into batches or in which order identical rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets of a new table. The count is part of the table's path and never changes afterwards.
BUCKETS = 32
_BUCKET, _COUNT, _VERSION = "_bucket=", "buckets=", "version="


def _folders(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """Sub-folders of ``path`` named ``prefix`` and a number, by that number."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []
    return {int(n[len(prefix):]): f"{path.rstrip('/')}/{n}" for n in names if n.startswith(prefix)}


def _versions(spark: SparkSession, table_path: str) -> dict[int, str]:
    """Complete versions of the table, oldest first."""
    found = {}
    for counted in _folders(spark, table_path, _COUNT).values():
        for number, path in sorted(_folders(spark, counted, _VERSION).items()):
            marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
            if marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
                found[number] = path
    return found


def current_version(spark: SparkSession, table_path: str) -> int | None:
    """Newest complete version number of the table, None when it has none."""
    return max(_versions(spark, table_path), default=None)


def current_folders(spark: SparkSession, table_path: str) -> dict[int, str]:
    """The folder that holds the current rows of each bucket; all others are superseded."""
    found: dict[int, str] = {}
    for path in _versions(spark, table_path).values():
        found |= _folders(spark, path, _BUCKET)
    return found


def read_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The table's current rows, None when it never had any."""
    folders = current_folders(spark, table_path)
    return spark.read.parquet(*folders.values()) if folders else None


def merge_by_key(spark: SparkSession, table_path: str, extract: DataFrame, key: str,
                 buckets: int = BUCKETS) -> DataFrame:
    """Upsert ``extract`` into the table by ``key`` and return the current table.

    Rows without a key are left out. ``buckets`` counts for a new table only; choose
    it so that one bucket stays cheap to rewrite.
    """
    buckets = next(iter(_folders(spark, table_path, _COUNT)), buckets)
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    incoming = extract.where(F.col(key).isNotNull()).dropDuplicates([key])
    version = current_version(spark, table_path)
    if version is None:
        merged = incoming
    else:
        folders = current_folders(spark, table_path)
        touched = [r[0] for r in incoming.select(bucket).distinct().collect()]
        stored = [folders[b] for b in touched if b in folders]
        changed = touched
        if stored:
            # Incoming rows that are new or differ from the stored row of their key.
            current = spark.read.parquet(*stored)
            same = [F.col(f"_in.{c}").eqNullSafe(F.col(f"_cur.{c}")) for c in current.columns]
            differing = incoming.alias("_in").join(current.alias("_cur"), same, "left_anti")
            changed = [r[0] for r in differing.select(bucket).distinct().collect()]
        if not changed:
            return read_current(spark, table_path) if folders else incoming
        merged = incoming.where(bucket.isin(changed))
        stored = [folders[b] for b in changed if b in folders]
        if stored:
            current = spark.read.parquet(*stored)
            merged = current.join(merged.select(key), key, "left_anti").unionByName(merged.select(*current.columns))
    out = f"{table_path.rstrip('/')}/{_COUNT}{buckets}/{_VERSION}{(version or 0) + 1:08d}"
    # Rebalancing gathers a bucket in few files and still splits one too large for a task.
    (merged.withColumn(_BUCKET[:-1], bucket).hint("rebalance", _BUCKET[:-1])
           .write.mode("overwrite").partitionBy(_BUCKET[:-1]).parquet(out))
    current = read_current(spark, table_path)
    return incoming if current is None else current


# DuckDB statements of a merge of a whole extract into an empty table.
UPSERT_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases WHERE purchase_id IS NOT NULL"
UPSERT_LOGINS_SQL = "SELECT DISTINCT * FROM logins WHERE login_id IS NOT NULL"
