"""Every corpus query returns a row for each document or page of a folder."""

import os

import pytest

import corpus_pipeline
from coursepulse.llm import queries


@pytest.mark.parametrize(("query", "table"), [
    (queries.quality_rule_ledger, "documents"), (queries.archived_captures, "pages"),
    (queries.token_files_index, "documents"), (queries.quality_scores, "documents"),
    (queries.document_languages, "documents"), (queries.private_data_spans, "documents"),
    (queries.near_duplicate_documents, "documents"), (queries.repeated_passages, "documents"),
    (queries.benchmark_contamination, "documents")])
def test_one_row_each(spark, query, table):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = query(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/{table}.parquet").count()


def test_pipeline_keeps_one_of_equal_rows(spark):
    text, other = "one two three four five six seven eight nine ten", "quite another text that shares its id only"
    rows = [(1, text), (1, text), (2, text), (3, "something else entirely"), (3, "something else entirely"),
            (2, other), (None, "no id at all"), (None, "nor this one here"), (7, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], rows[3], *rows[5:]]))


def test_pipeline_drops_contaminated_rows_only(spark, tmp_path):
    item = "What is the name of the river that flows through this old town"
    spark.createDataFrame([(1, item), (2, "the river"), (3, None)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    rows = [(1, "Asked: " + item), (1, "we sat by the river all day long"), (2, "The river!"), (None, item.upper()),
            (None, "what is the name of the river"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[1], *rows[4:]]))


def test_whole_pipeline(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pieces = corpus_pipeline.run(spark, folder)
    kept = pieces.select("doc_id").distinct()
    assert 0 < kept.count() < spark.read.parquet(f"{folder}/documents.parquet").count()
    assert pieces.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").isEmpty()
