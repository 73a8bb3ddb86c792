import random
import zlib

import numpy as np
import pytest

from retailflow.llm import lm_scoring, queries
from retailflow.llm.lm_scoring import TrainingConfig
from retailflow.llm.log_bilinear import LogBilinear, Normaliser
from tests.llm.support import EDGE_CASE_TEXTS, create_df, generate_text, write_corpus
from tests.support.compare import (
    assert_matches_sql,
    collect_rows,
    collect_sorted_tuples,
)


def with_held_out_ids(sql: str, ids: list[int]) -> str:
    return f"WITH held_out_ids AS (SELECT unnest({ids}) AS doc_id) FROM ({sql})"


def test_gradients_equal_finite_differences_of_contrastive_loss():
    rng = np.random.default_rng(0)
    unigram = rng.dirichlet(np.ones(6))
    model = LogBilinear(unigram, 3, rng)
    model.weights = {
        name: rng.normal(0, 0.5, w.shape) for name, w in model.weights.items()
    }
    contexts = rng.integers(0, 6, (2, 40))
    targets = rng.integers(0, 6, 40)
    noise = model.draw_noise(40, rng)
    initial_weights = model.flat_weights()
    gradients = model.gradients(contexts, targets, noise, penalty=0)

    def compute_loss(weights: np.ndarray) -> float:
        model.set_flat_weights(weights)
        (near_logits, far_logits), candidates = model.logit_tables(), np.vstack(
            [targets, noise]
        )
        log_odds = (
            near_logits[contexts[0], candidates] + far_logits[contexts[1], candidates]
        )
        log_odds -= np.log(len(noise) * unigram[candidates])
        return (
            np.logaddexp(0, -log_odds[0]).sum() + np.logaddexp(0, log_odds[1:]).sum()
        ) / 40

    deltas = np.eye(len(initial_weights)) * 1e-5
    numerical = [
        (compute_loss(initial_weights + delta) - compute_loss(initial_weights - delta))
        / 2e-5
        for delta in deltas
    ]
    analytical = np.concatenate([gradients[name].ravel() for name in model.weights])
    assert analytical == pytest.approx(numerical, abs=1e-5)


def test_probabilities_sum_to_one_in_every_context():
    rng = np.random.default_rng(0)
    model = LogBilinear(rng.dirichlet(np.ones(7)), 4, rng)
    model.set_flat_weights(rng.normal(0, 1, len(model.flat_weights())))
    *contexts, targets = np.indices((7, 7, 7)).reshape(3, -1)
    log_probs = Normaliser(model).log_probabilities(np.stack(contexts), targets)
    assert np.exp(log_probs).reshape(-1, 7).sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_baseline_matches_sql_spec_and_model_outperforms_it(spark, corpus_dir, specs):
    scores = queries.language_model_scores(spark, corpus_dir)
    held_out_ids = [n for n in range(1000) if zlib.crc32(str(n).encode()) % 7 == 2]
    sql = with_held_out_ids(specs["add_one_scores"], held_out_ids)
    assert_matches_sql(scores.drop("score"), corpus_dir, sql)
    held_out_gain = scores.filter("held_out").selectExpr(
        "sum(score - base_score) / sum(n_tokens)"
    )
    assert held_out_gain.first()[0] > 0.2


@pytest.mark.parametrize("local_tokens", [0, 15, 100_000])
def test_edge_case_baseline_scores_match_sql_for_any_local_token_limit(
    spark, tmp_path, specs, local_tokens
):
    rng = random.Random(0)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "x" * 500,
                generate_text(rng, 400),
                *EDGE_CASE_TEXTS[::2],
                "Un seen",
            ]
        )
    )
    config = TrainingConfig(local_tokens=local_tokens, min_steps=2)
    model = lm_scoring.fit_model(create_df(spark, rows[:-4]), config)
    scores = lm_scoring.score_documents(create_df(spark, rows), model)
    sql = with_held_out_ids(
        specs["add_one_scores"], [doc_id for doc_id, _ in rows[-4:]]
    )
    sql = f"SELECT * EXCLUDE (held_out, train_tokens) FROM ({sql})"
    assert_matches_sql(
        scores.drop("score"), write_corpus(tmp_path, documents=rows), sql
    )
    assert all(
        -np.inf < score < 0 for (score,) in collect_sorted_tuples(scores, "score")
    )


def test_text_probabilities_depend_on_word_order_and_sum_to_one(spark):
    config = TrainingConfig(word_symbols=2, spelling_symbols=1)
    model = lm_scoring.fit_model(
        create_df(spark, enumerate(["a b", "a c", "a b"] * 2000)), config
    )
    texts = [""]
    for text in texts:
        texts += (
            [f"{text} {word}" for word in ("a", "b", "c", "?")]
            if len(text) < 10
            else []
        )
    scored_df = lm_scoring.score_documents(create_df(spark, enumerate(texts)), model)
    scores = dict(collect_sorted_tuples(scored_df, "doc_id", "score"))
    probabilities = {
        text.strip(): 10 ** scores[doc_id] for doc_id, text in enumerate(texts)
    }
    assert 0.99 < sum(probabilities.values()) <= 1 + 1e-6
    assert probabilities["a b"] == pytest.approx(2 / 3, abs=0.1)
    assert probabilities["b a"] < 0.001


def test_model_fit_on_empty_corpus_scores_long_null_and_duplicate_rows(spark):
    model = lm_scoring.fit_model(create_df(spark, []))
    rows = [(None, None), (1, "a b"), (1, "a b"), (1, "word " * 600_000)]
    scores = collect_rows(
        lm_scoring.score_documents(create_df(spark, rows), model).orderBy("n_tokens")
    )
    assert [row["n_tokens"] for row in scores] == [1, 3, 3, 600_001]
    assert all(
        row["n_known"] == row["base_score"] == 0 > row["score"] for row in scores
    )
    assert lm_scoring.score_documents(create_df(spark, []), model).isEmpty()
