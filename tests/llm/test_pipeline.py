"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from tests.compare import to_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.tables import read_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, medium_dir, tmp_path):
    docs = original = spark.read.parquet(f"{medium_dir}/documents.parquet")
    snapshots = [dict(to_sorted_rows(docs.select("doc_id", "text")))]
    for name, stage in STAGES.items():
        assert docs.dtypes == original.dtypes
        stage(spark, docs, medium_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        snapshots.append(dict(to_sorted_rows(docs.select("doc_id", "text"))))
        assert (
            snapshots[-1].items() <= snapshots[-2].items()
            and len(snapshots[-1]) == docs.count()
        )
    _, non_toxic, deduplicated, decontaminated, mixed, sharded = snapshots

    labels = read_rows(medium_dir, "labels", "doc_id", "toxic")
    assert sum((doc_id in non_toxic) != toxic for doc_id, toxic in labels) > 0.97 * len(
        labels
    )
    assert (
        len(set(deduplicated.values()))
        == len(deduplicated)
        <= len(set(non_toxic.values()))
        < len(non_toxic)
    )
    items = [text for (text,) in read_rows(medium_dir, "benchmark", "text")]
    assert not any(item in text for text in decontaminated.values() for item in items)
    assert 0.95 * len(deduplicated) < len(decontaminated) < len(deduplicated)
    n_before, n_after = (
        sum(len(text.split()) for text in texts.values())
        for texts in (decontaminated, mixed)
    )
    assert n_after == pytest.approx(0.8 * n_before, rel=0.02)
    assert sharded == mixed and docs.select("shard").distinct().count() == 16

    corpus_pipeline.main([medium_dir, f"{tmp_path}/shards"])
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(docs.columns)
    ) == to_sorted_rows(docs)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, name):
    docs = make_edge_case_documents(spark)
    result = STAGES[name](spark, docs, small_dir)
    assert sorted(result.columns) == sorted(docs.columns)
    assert (
        set()
        < set(to_sorted_rows(result.select("doc_id", "text", "lang", "source")))
        <= set(EDGE_CASE_ROWS)
    )
    assert to_sorted_rows(STAGES[name](spark, documents(spark, []), small_dir)) == []
