import random

import numpy as np
import pytest

from retailflow.llm import language_id, queries
from retailflow.llm.byte_network import ByteNetwork
from retailflow.llm.frames import read_table
from retailflow.llm.language_id import identify_language
from tests.llm.support import LANGUAGES, create_df, generate_text
from tests.support.compare import collect_sorted_tuples


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 80, lang), lang) for n in range(20) for lang in LANGUAGES
    ]
    return [
        *rows,
        *[rows[0]] * 40,
        (1, None, "dd"),
        (2, "123", "ee"),
        (None, "text", None),
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return language_id.fit_languages(create_df(spark, examples), steps=120)


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, rng, filters_per_width=2, dimensions=2)
    network.weights = {
        name: value.astype(float) for name, value in network.weights.items()
    }
    windows = rng.integers(0, 6, (5, 12))
    labels = rng.integers(0, 3, 5)

    def compute_perturbed_loss(weights: np.ndarray, delta: np.ndarray) -> float:
        weights += delta
        loss = -np.log(network.probabilities(windows)[range(5), labels]).mean()
        weights -= delta
        return loss

    for name, gradient in network.gradients(windows, labels).items():
        weights = network.weights[name]
        delta = rng.normal(0, 1e-6, weights.shape) * (
            (weights != 0) | (name != "filters")
        )
        finite_difference = (
            compute_perturbed_loss(weights, delta)
            - compute_perturbed_loss(weights, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(
            finite_difference, rel=1e-4, abs=0
        ), name


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    predictions = queries.language_predictions(spark, corpus_dir).filter("held_out")
    joined = predictions.join(read_table(spark, corpus_dir, "documents"), "doc_id")
    rows = collect_sorted_tuples(joined, "lang", "lang_pred", "score")
    assert 200 < len(rows) < 300 and all(0 <= score <= 1 for *_, score in rows)
    assert np.mean([actual == predicted for actual, predicted, _ in rows]) >= 0.98


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    rng = random.Random(1)
    long_text = f"{generate_text(rng, 25_000, 'aa')} {generate_text(rng, 75_000, 'bb')}"
    texts = [None, "", " 12 + 3 😀", "жу", long_text]
    prediction = identify_language("text", model).alias("found")
    rows = collect_sorted_tuples(
        create_df(spark, enumerate(texts)).select("doc_id", prediction),
        "doc_id",
        "found.*",
    )
    assert model.languages == LANGUAGES
    assert [lang for _, lang, _ in rows] == ["und", "und", "und", "cc", "bb"]
    assert rows[0][2] == 0 and rows[4][2] == pytest.approx(0.8, abs=0.05)


def test_filter_keeps_only_monolingual_texts_in_requested_languages(spark, model):
    rng = random.Random(2)
    monolingual_rows = [
        (n, generate_text(rng, 300, lang), None) for n, lang in enumerate(LANGUAGES)
    ]
    mixed_text = " ".join(
        text.encode()[:1500].decode(errors="ignore") for _, text, _ in monolingual_rows
    )
    documents = create_df(
        spark,
        [
            *monolingual_rows,
            monolingual_rows[0],
            (7, mixed_text, "aa"),
            (8, None, "aa"),
        ],
    )
    filtered_df = language_id.filter_by_language(
        documents, model, languages=["aa", "cc"]
    )
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        documents.filter("doc_id IN (0, 2)")
    )


def test_training_sample_is_bounded_and_independent_of_row_order_and_ids(
    spark, examples
):
    reordered = [(None, text, lang) for _, text, lang in reversed(examples)]
    original_weights, reordered_weights = (
        language_id.fit_languages(
            create_df(spark, rows), sample_size=25, steps=5
        ).network.weights
        for rows in (examples, reordered)
    )
    assert all(
        np.array_equal(original_weights[name], reordered_weights[name])
        for name in original_weights
    )
    small_sample_model = language_id.fit_languages(
        create_df(spark, examples), sample_size=2, steps=1
    )
    assert len(small_sample_model.languages) == 2


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "ka", "aa")], ("aa", 1))]
)
def test_fits_model_with_zero_or_one_language(spark, rows, expected):
    model = language_id.fit_languages(create_df(spark, rows))
    filtered_df = language_id.filter_by_language(
        create_df(spark, [(1, "some text"), (2, "12")]), model
    )
    assert [
        tuple(row[0])
        for row in filtered_df.select(identify_language("text", model)).collect()
    ] == [expected]
