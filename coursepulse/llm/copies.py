"""Rows that share their document id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursepulse.session import work_dir


def split_repeated_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(rows with a doc_id of their own or none, rows that share theirs). The latter is None if all ids differ.

    Only ids are shuffled, so tables without repeated ids pay little for the question.
    """
    path = work_dir(docs.sparkSession, "repeated-ids")
    docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id").write.parquet(path)
    ids = docs.sparkSession.read.schema("doc_id long").parquet(path)
    if ids.isEmpty():
        return docs, None
    return tuple(docs.join(ids, "doc_id", how).select(docs.columns) for how in ("left_anti", "left_semi"))
