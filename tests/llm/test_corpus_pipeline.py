from collections import Counter

import pytest

import corpus_pipeline
from recordlift.storage import materialize
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
)


def run_stages(spark, docs_df, data_dir):
    """Run the stages in order and return their output row counts per doc_id, keyed by stage name."""
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, data_dir), name)
        assert (
            result_df.columns == docs_df.columns
            or name == corpus_pipeline.STAGES[-1][0]
        )
        id_counts[name], docs_df = (
            Counter(row.doc_id for row in result_df.select("doc_id").collect()),
            result_df,
        )
    return id_counts


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, corpus):
    labels = (
        spark.read.parquet(f"{corpus_dir}/labels.parquet")
        .where("quality = 1 AND toxic = 0")
        .collect()
    )
    clean = {row.doc_id for row in labels}
    text = next(
        row.text
        for row in corpus
        if row.doc_id in clean and 1500 < len(row.text) < 3000
    )
    # Synthetic documents: one toxic, one low-quality and one near-duplicate.
    synthetic = {
        -1: text + " you stupid 1d10t" * 4,
        -2: text.replace(" ", "### "),
        10**9: text.replace(" ", "  ", 3),
    }
    edge_cases = [*enumerate(EDGE_CASE_TEXTS, 10**6), (None, text), (None, None)]
    input_rows = [row[:4] for row in corpus + corpus[:20]] + [
        (*row, None, None) for row in [*synthetic.items(), *edge_cases]
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(input_rows, DOCUMENTS_SCHEMA)
    )
    non_toxic, high_quality, deduped, mixed, packed = run_stages(
        spark, docs_df, corpus_dir
    ).values()

    assert (
        -1 not in non_toxic
        and -2 in non_toxic
        and -2 not in high_quality
        and 10**9 in high_quality
        and 10**9 not in deduped
    )
    assert len(clean - non_toxic.keys()) <= 0.01 * len(clean) and len(
        clean - high_quality.keys()
    ) <= 0.05 * len(clean)
    assert (
        non_toxic.keys()
        > high_quality.keys()
        > deduped.keys()
        > mixed.keys()
        == packed.keys()
    )
    assert (
        set(deduped.values()) == {1}
        and set(mixed.values()) == {1, 2}
        and packed >= mixed
    )


def test_run_leaves_only_final_output_in_shared_folder(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr("recordlift.storage.shared_folder", lambda spark: str(tmp_path))
    packed_df = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert 0 < packed_df.selectExpr("max(offset + length)").first()[0] <= 2048
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1


@pytest.mark.parametrize("given", [[], [(1, None, None, None)]])
def test_empty_or_fully_filtered_corpus_produces_no_rows(spark, corpus_dir, given):
    assert not run_stages(
        spark, spark.createDataFrame(given, DOCUMENTS_SCHEMA), corpus_dir
    )["best_fit_packing"]
