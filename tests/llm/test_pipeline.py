"""Tests for the corpus pipeline and the behaviour shared by all document operators. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import queries
from starloom.llm.__main__ import main
from starloom.llm.language_model import score_against_rest
from starloom.llm.pii import find_pii
from starloom.llm.quality_rules import judge_quality
from starloom.llm.simhash import near_duplicate_groups
from starloom.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_long_text,
    prose,
    read_column_by_id,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_by_key

CONFLICTING_COLUMNS = "ids piece start length offset sequence_id report kept score spans fingerprint first block n_words".split()


def with_conflicting_columns(docs):
    return docs.withColumns(
        {
            "n_chars": F.lit(None).cast("long"),
            **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")),
        }
    )


def test_each_stage_processes_previous_stage_output(spark, generated_dir):
    texts = read_column_by_id(generated_dir, "documents", "text")
    quality_labels = read_column_by_id(generated_dir, "labels", "quality")
    first, second, third = (prose(seed, 300) for seed in range(3))
    labelled_spam = next(
        text
        for doc_id, text in texts.items()
        if quality_labels.get(doc_id) == 0 and text.count("!!") > 50
    )
    non_repetitive_spam = prose(9, 300).upper().replace(" ", "!! ")
    input_texts = [
        first,
        "too short",
        labelled_spam,
        non_repetitive_spam,
        first,
        f"{second} Write to a.b@example.org",
        third,
    ]
    docs = make_documents_df(spark, input_texts).withColumn(
        "n_chars", F.length("text").cast("long")
    )

    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, generated_dir))
        ids_per_stage.append(sorted(collect_by_key(docs, "doc_id")))
    assert ids_per_stage == [[0, 3, 4, 5, 6], [0, 4, 5, 6], [0, 5, 6], [0, 5, 6]]
    expected_texts = {0: first, 5: f"{second} Write to [EMAIL]", 6: third}
    assert_rows_equal(
        docs, [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    )


def test_pipeline_retains_clean_documents_and_drops_low_quality_and_duplicates(
    spark, generated_dir
):
    texts = read_column_by_id(generated_dir, "documents", "text")
    quality_labels = read_column_by_id(generated_dir, "labels", "quality")
    packed_by_id = collect_by_key(corpus_pipeline.run(spark, generated_dir), "doc_id")
    assert not any(quality_labels.get(doc_id) == 0 for doc_id in packed_by_id)
    retained_texts = {texts[doc_id] for doc_id in packed_by_id}
    assert len(retained_texts) == len(packed_by_id)
    clean_texts = {
        text
        for doc_id, text in texts.items()
        if quality_labels.get(doc_id) == 1 and len(text.split()) >= 50
    }
    assert len(clean_texts & retained_texts) >= 0.95 * len(clean_texts)


def test_interrupted_run_resumes_from_last_checkpoint(
    warehouse, tmp_path, empty_corpus_dir, monkeypatch
):
    texts = [prose(1), "too short", prose(1), f"{prose(2)} a@example.org"]
    input_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    )
    stages = corpus_pipeline.STAGES

    def raise_interrupted(*_):
        raise InterruptedError

    failing_stages = [(name, raise_interrupted) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3] + failing_stages[3:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(warehouse, input_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + stages[3:])
    expected_df = pack(
        make_documents_df(warehouse.spark, [prose(1), f"{prose(2)} [EMAIL]"], [0, 3])
    )
    assert_rows_equal(
        corpus_pipeline.run_with_checkpoints(warehouse, input_dir),
        expected_df.collect(),
    )
    with pytest.raises(ValueError, match="was not made from"):
        corpus_pipeline.run_with_checkpoints(warehouse, empty_corpus_dir)


def test_empty_corpus_produces_empty_output(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()
    assert queries.quality_classifier(spark, empty_corpus_dir).isEmpty()
    assert queries.nearest_neighbours(spark, empty_corpus_dir).isEmpty()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_does_not_modify_edge_case_rows_or_extra_columns(
    spark, empty_corpus_dir, name
):
    texts = [*EDGE_CASE_TEXTS, make_long_text(), prose(1), prose(1), prose(2)]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, empty_corpus_dir)
    assert result_df.dtypes == docs.dtypes
    rows = result_df.collect()
    assert set(rows) <= set(docs.collect()) and {99, None} <= {
        row.doc_id for row in rows
    }


def pack(docs):
    return corpus_pipeline.pack_sequences(docs.sparkSession, docs, "")


@pytest.mark.parametrize(
    "operator",
    [judge_quality, find_pii, score_against_rest, near_duplicate_groups, pack],
)
def test_operator_returns_one_row_per_input_and_ignores_extra_columns(spark, operator):
    docs = make_documents_df(spark, ["a b c", "a b c", "a b d", None], [1, 1, None, 2])
    baseline_df = operator(docs)
    assert_rows_equal(baseline_df.select("doc_id"), [(1,), (1,), (None,), (2,)])
    assert_rows_equal(operator(with_conflicting_columns(docs)), baseline_df.collect())


def test_cli_runs_job_and_writes_output(spark, odd_corpus_dir, tmp_path):
    main(["quality_rules", odd_corpus_dir, str(tmp_path / "result")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")),
        queries.quality_rules(spark, odd_corpus_dir).collect(),
    )
