import random

import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from retailflow.sources.scratch import materialize
from tests.llm.support import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    generate_text,
    write_corpus,
)
from tests.support.compare import collect_sorted_tuples


def test_each_stage_removes_only_its_target_rows(spark, tmp_path, tokenizer):
    rng = random.Random(0)
    clean_rows = [
        (n, generate_text(rng, 200, lang), lang)
        for n, lang in enumerate(LANGUAGES * 15)
    ]
    clean_rows += [(None, generate_text(rng, 20_000), None)]
    benchmark_text = generate_text(rng, 40)
    bad_rows_by_stage = [
        [(100, None, "aa"), (101, "12 34 " * 50, "aa")],
        [
            (102, "ka lo mi", "aa"),
            (103, generate_text(rng, 200).replace(" ", " || "), "aa"),
        ],
        [
            clean_rows[0],
            (104, *clean_rows[1][1:]),
            (105, replace_random_words(rng, clean_rows[3][1], 2), "aa"),
        ],
        [
            (
                106,
                f"{generate_text(rng, 100)} {replace_random_words(rng, benchmark_text, 1)} {generate_text(rng, 100)}",
                "aa",
            )
        ],
    ]
    data_dir = write_corpus(tmp_path, benchmark=[(1, benchmark_text)])
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    documents_df = create_df(spark, sum(bad_rows_by_stage, clean_rows))
    for num_completed, (name, stage) in enumerate(filter_stages, start=1):
        documents_df = materialize(stage(spark, documents_df, data_dir), name)
        expected_df = create_df(
            spark, sum(bad_rows_by_stage[num_completed:], clean_rows)
        )
        assert documents_df.columns == expected_df.columns
        assert collect_sorted_tuples(documents_df) == collect_sorted_tuples(
            expected_df
        ), name
    encoded = dict(
        collect_sorted_tuples(encode(spark, documents_df, data_dir), "doc_id", "ids")
    )
    assert encoded == {
        doc_id: tokenizer.encode(text).ids for doc_id, text, _ in clean_rows
    }


def test_fully_filtered_corpus_leaves_only_empty_output(
    watched_spark, scratch_in_use, tmp_path
):
    data_dir = write_corpus(
        tmp_path, documents=[(1, text, None) for text in EDGE_CASE_TEXTS]
    )
    result_df = corpus_pipeline.run(watched_spark, data_dir)
    assert result_df.isEmpty() and "ids" in result_df.columns
    assert scratch_in_use() == ["output"]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(tmp_path / "corpus", documents=enumerate("abcd"))
    started_stages = []

    def run_pipeline(*conditions: str):
        def make_filter_stage(condition: str):
            return lambda _, df, __: started_stages.append(condition) or df.filter(
                condition
            )

        stages = zip(("first", "second"), map(make_filter_stage, conditions))
        monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages))
        return corpus_pipeline.run(spark, data_dir, str(tmp_path / "output"))

    failing_condition = "assert_true(doc_id < 3) IS NULL"
    with pytest.raises(SparkRuntimeException):
        run_pipeline("doc_id > 0", failing_condition)
    assert collect_sorted_tuples(run_pipeline("doc_id > 0", "doc_id < 3"), "text") == [
        ("b",),
        ("c",),
    ]
    assert started_stages == ["doc_id > 0", failing_condition, "doc_id < 3"]
