import math
import random
from collections import Counter

import pytest

from retailflow.llm import quality, queries
from retailflow.llm.frames import read_table
from retailflow.llm.quality import LanguageProfile
from tests.llm.support import EDGE_CASE_TEXTS, create_df, generate_text, write_corpus
from tests.support.compare import assert_matches_sql, collect_sorted_tuples


def reference_js_distance(
    counts: list[int], expected_probs: list[float], sample_size: float
) -> float:
    observed_probs = [count / sum(counts) for count in counts]
    divergence = sum(
        a * math.log2(2 * a / (p + q)) / 2
        for p, q in zip(observed_probs, expected_probs)
        for a in (p, q)
        if a
    )
    return math.sqrt(
        max(divergence - (len(counts) - 1) / (8 * math.log(2) * sample_size), 0)
    )


def test_counts_match_reference_sql(spark, tmp_path, corpus_dir, specs):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b\n", "<#> "], k=size)) for size in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "a " * 5,
        "a " * 6,
        generate_text(rng, 50_000),
    ]
    edge_case_dir = write_corpus(tmp_path / "odd", documents=enumerate(texts))
    for data_dir in (corpus_dir, edge_case_dir, write_corpus(tmp_path / "empty")):
        counts_df = queries.quality_verdicts(spark, data_dir).drop(
            "class_distance", "word_distance"
        )
        assert_matches_sql(counts_df.drop("kept"), data_dir, specs["quality_counts"])
        assert counts_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_distances_are_jensen_shannon_to_the_nearest_profile(spark):
    profiles = [
        LanguageProfile(
            "aa", [0.8, 0.15, 0.03, 0.0, 0.02, 0.0], {"ka": 0.2, "lo": 0.1}
        ),
        LanguageProfile(
            "bb", [0.5, 0.3, 0.05, 0.05, 0.05, 0.05], {"lo": 0.3, "ör": 0.3}
        ),
    ]
    rng = random.Random(0)
    vocabulary = ["ka", "lo", "ör", "Émi,", "42", "a|b", "longer"]
    texts = [" ".join(rng.choices(rng.sample(vocabulary, 4), k=400)) for _ in range(20)]
    quality_col = quality.assess_quality("text", "lang", profiles).alias("found")
    for text, row in (
        create_df(spark, enumerate(texts)).select("text", quality_col).collect()
    ):
        predicates = (
            str.islower,
            str.isspace,
            str.isupper,
            str.isdigit,
            ",".__eq__,
            "|".__eq__,
        )
        class_counts, word_counts = [
            sum(map(predicate, text)) for predicate in predicates
        ], Counter(text.split())
        class_distances, word_distances = [], []
        for profile in profiles:
            class_distances.append(
                reference_js_distance(class_counts, profile.classes, len(text) / 8)
            )
            counts = [word_counts[word] for word in profile.words]
            expected_probs = list(profile.words.values())
            word_distances.append(
                reference_js_distance(
                    [*counts, 400 - sum(counts)],
                    [*expected_probs, 1 - sum(expected_probs)],
                    400,
                )
            )
        assert row.class_distance == pytest.approx(min(class_distances))
        assert row.word_distance == pytest.approx(min(word_distances))


def test_filter_drops_low_quality_text_and_keeps_prose_regardless_of_language_label(
    spark,
):
    rng = random.Random(0)
    clean_rows = [
        (generate_text(rng, 200, lang), lang)
        for lang in ("aa", "bb")
        for _ in range(30)
    ]
    clean_rows += [(generate_text(rng, 200, "bb"), label) for label in ("aa", None)]
    clean_rows += [
        (generate_text(rng, 200, "cc"), "cc"),
        (generate_text(rng, 12) + " 0123456789" * 2, "aa"),
    ]
    words = generate_text(rng, 200).split()
    low_quality_texts = [
        *(None, "too short", "the same five words again " * 40),
        *(" ".join(words).upper(), " | ".join(words), " ".join(map(str, range(200)))),
        " ".join(word for word in generate_text(rng, 400).split() if len(word) > 6),
    ]
    rows = [(1, *row) for row in [*clean_rows, clean_rows[0]]] + [
        (None, text, "aa") for text in low_quality_texts
    ]
    documents_df = create_df(spark, rows)
    profiles = quality.fit_profiles(documents_df)
    assert [profile.lang for profile in profiles] == ["aa", "bb"]
    filtered_df = quality.filter_by_quality(documents_df, profiles)
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        documents_df.filter("doc_id = 1")
    )


def test_rarest_of_hundreds_of_languages_is_profiled_and_filtered(spark):
    rng = random.Random(0)
    rows = [(1, generate_text(rng, 20), f"l{n % 300}") for n in range(300 * 15)]
    rows += [(2, generate_text(rng, 200, "cc"), "rare") for _ in range(10)]
    rows += [(3, generate_text(rng, 200, "cc").replace(" ", " || "), "rare")]
    documents_df = create_df(spark, rows)
    profiles = quality.fit_profiles(documents_df)
    assert len(profiles) == 301
    filtered_df = quality.filter_by_quality(
        documents_df.filter("lang = 'rare'"), profiles
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(2,)] * 10


def test_verdicts_agree_with_held_out_labels(spark, corpus_dir, capsys):
    verdicts_df = queries.quality_verdicts(spark, corpus_dir)
    labelled_df = verdicts_df.join(read_table(spark, corpus_dir, "labels"), "doc_id")
    rows = collect_sorted_tuples(labelled_df, "quality", "kept", "base_failed")
    confusion_matrix = Counter(
        (label, is_kept) for label, is_kept, base_failed in rows if not base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]

    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all") == 1
