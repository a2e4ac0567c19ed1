"""The nightly refresh: load, validate, segment, summarise and export, restartably.

Stages run in order and each writes its output before the next starts, then notes
what it was made from: the input files and, from the segmentation on, the as-of
date. A restarted run skips stages whose note still holds and rewrites (never
appends to) all others, so changed inputs or another date never return old results. Later stages read the typed tables written by
the load stage, so every stage of one run sees the same inputs. Validation
findings are kept with the run and do not stop later stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.operators import segments, validation
from coursepulse.operators.rfm import DEFAULT_AS_OF
from coursepulse.sources.csv_export import export_csv, read_exported_csv
from coursepulse.sources.raw_load import load_raw_tables
from coursepulse.sources.tables import table_path

STAGES = ["load_raw_tables", "validation_report", "customer_segmentation",
          "segment_distribution", "export_result_csv"]


def _input_state(spark: SparkSession, in_dir: str) -> str:
    """A short text that changes when an input file is added, removed or rewritten."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(in_dir, name) for name in schemas.TABLES])
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
    count, total = files.agg(F.count("file"), F.sum("file")).first()
    return f"{in_dir} {count} {total}"


def _done(spark: SparkSession, note_path: str, made_from: str) -> bool:
    """Whether the stage's note exists, is whole and names the same inputs."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{note_path}/_SUCCESS")
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return False
    return [row.value for row in spark.read.text(note_path).collect()] == [made_from]


def _write_note(spark: SparkSession, path: str, text: str) -> None:
    spark.range(1).select(F.lit(text).alias("value")).coalesce(1).write.mode("overwrite").text(path)


def _typed(spark: SparkSession, run_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{run_dir}/load/typed/{name}")


def export_results(spark: SparkSession, segmentation: DataFrame, distribution: DataFrame,
                   out_dir: str) -> DataFrame:
    """Write both result tables as quoted CSV and return rows written per table."""
    counts = []
    for name, df in (("segmentation", segmentation), ("segment_distribution", distribution)):
        path = f"{out_dir}/{name}_csv"
        export_csv(df, path)
        back = read_exported_csv(spark, path, df.schema)
        counts.append(back.agg(F.count(F.lit(1)).alias("rows_written"))
                      .select(F.lit(name).alias("table_name"), "rows_written"))
    return counts[0].unionByName(counts[1])


def nightly_refresh(spark: SparkSession, in_dir: str, run_dir: str, as_of: str = DEFAULT_AS_OF,
                    stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the refresh into ``run_dir``; one summary row per stage.

    ``stop_after`` ends the run after the named stage, as an interrupted run would.
    """
    def load() -> DataFrame:
        return load_raw_tables(spark, in_dir, f"{run_dir}/load")

    def report() -> DataFrame:
        t = {n: _typed(spark, run_dir, n) for n in ("customers", "purchases", "assessments", "logins")}
        return validation.validation_report(t["customers"], t["purchases"], t["assessments"], t["logins"])

    def segmentation() -> DataFrame:
        return segments.customer_segmentation(_typed(spark, run_dir, "purchases"),
                                              _typed(spark, run_dir, "assessments"),
                                              _typed(spark, run_dir, "logins"), as_of)

    def distribution() -> DataFrame:
        return segments.segment_distribution(spark.read.parquet(f"{run_dir}/customer_segmentation"))

    def exports() -> DataFrame:
        return export_results(spark, spark.read.parquet(f"{run_dir}/customer_segmentation"),
                              spark.read.parquet(f"{run_dir}/segment_distribution"), f"{run_dir}/export")

    steps: dict[str, Callable[[], DataFrame]] = {
        "load_raw_tables": load, "validation_report": report, "customer_segmentation": segmentation,
        "segment_distribution": distribution, "export_result_csv": exports}
    inputs = _input_state(spark, in_dir)
    finished = []
    for stage in STAGES:
        note = f"{run_dir}/made_from/{stage}"
        made_from = inputs if stage in ("load_raw_tables", "validation_report") else f"{inputs} {as_of}"
        if not _done(spark, note, made_from):
            _write_note(spark, note, "unfinished")  # an older note must not vouch for a half-written output
            steps[stage]().write.mode("overwrite").parquet(f"{run_dir}/{stage}")
            _write_note(spark, note, made_from)
        finished.append(stage)
        if stage == stop_after:
            break
    rows = [spark.read.parquet(f"{run_dir}/{s}").agg(F.count(F.lit(1)).alias("rows_out"))
            .select(F.lit(s).alias("stage"), F.lit(i).alias("_order"), "rows_out")
            for i, s in enumerate(finished)]
    summary = rows[0]
    for r in rows[1:]:
        summary = summary.unionByName(r)
    return summary.orderBy("_order").drop("_order")
