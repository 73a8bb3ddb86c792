import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailflow.llm import decontamination, queries
from retailflow.llm.decontamination import (
    ItemIndex,
    MatchRules,
    min_edit_distance,
    normalise,
)
from retailflow.llm.frames import read_table
from tests.llm.support import (
    BENCHMARK_ITEM_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
)
from tests.support.compare import collect_rows, collect_sorted_tuples


def reference_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_char != text_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def add_typos(rng: random.Random, text: str, num_edits: int, letters: str) -> str:
    for _ in range(num_edits):
        pos, (deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = text[:pos] + rng.choice(letters) * inserted + text[pos + deleted :]
    return text


@settings(deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=150), st.text("abé😀", max_size=200))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_edit_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("error_percent", [0, 2, 10, 30])
@pytest.mark.parametrize("letters", ["ab", "aášcdefgh語"])
def test_index_search_matches_brute_force(error_percent, letters):
    rng = random.Random(error_percent)

    def generate_string(size: int) -> str:
        return "".join(rng.choices(letters, k=size))

    items = [generate_string(size) for size in (20, 31, 33, 64, 110)]
    max_distances = [len(item) * error_percent // 100 for item in items]
    texts = [
        generate_string(padding)
        + add_typos(rng, item, max_distance + extra_edits, letters)
        + generate_string(padding)
        for item, max_distance in zip(items, max_distances)
        for extra_edits in (0, 0, 1, 3)
        for padding in (0, 25)
    ]
    index = ItemIndex(enumerate(items), MatchRules(error_percent))
    for text, matches in zip(texts, index.search(pa.array(texts)).to_pylist()):
        distances = enumerate(reference_edit_distance(item, text) for item in items)
        expected = {
            item_id: distance
            for item_id, distance in distances
            if distance <= max_distances[item_id]
        }
        assert {match["item_id"]: match["distance"] for match in matches} == expected


@pytest.mark.parametrize(
    "block_chars", [300, 10_000], ids=["several blocks", "one block"]
)
def test_detects_injected_benchmark_items_among_edge_case_rows(spark, block_chars):
    rng = random.Random(0)
    rules = MatchRules(block_chars=block_chars)
    first, second, third = (generate_text(rng, 30) for _ in range(3))
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, third),
        (4, None),
        (5, "one"),
        (6, ""),
    ]
    contaminated = {
        100: (f"{generate_text(rng, 400_000)} {first}", [(0, 1)]),
        101: (
            second.upper().replace(" ", ",\n") + first.replace("a", "X", 3),
            [(0, 2), (3, 1)],
        ),
        None: (third, [(0, None)]),
    }
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, first[:100]),
        (51, first[100:]),
        (51, first[100:]),
    ]
    documents = create_df(
        spark, clean + [(doc_id, text) for doc_id, (text, _) in contaminated.items()]
    )
    result = collect_rows(
        decontamination.find_contamination(
            documents, create_df(spark, items, BENCHMARK_ITEM_SCHEMA), rules
        )
    )
    assert len(result) == len(clean) + len(contaminated)
    for row in result:
        _, expected = contaminated.get(row["doc_id"], ("", []))
        assert [tuple(match.values()) for match in row["matches"]] == expected
    filtered_df = decontamination.drop_contaminated(
        documents, create_df(spark, items, BENCHMARK_ITEM_SCHEMA), rules
    )
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        create_df(spark, clean)
    )


def test_multi_block_search_does_not_materialize_document_text(
    watched_spark, scratch_in_use
):
    rng = random.Random(1)
    rules = MatchRules(block_chars=300)
    items = [(n, generate_text(rng, 30)) for n in range(6)]
    clean = [(n, generate_text(rng, 300)) for n in range(20)]
    contaminated = [(100 + n, items[n % 6][1]) for n in range(60)]
    documents = create_df(watched_spark, clean + contaminated)
    benchmark = create_df(watched_spark, items, BENCHMARK_ITEM_SCHEMA)
    filtered_df = decontamination.drop_contaminated(documents, benchmark, rules)
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == clean
    assert scratch_in_use() == ["leaking-texts"]
    assert watched_spark.read.parquet(*filtered_df.inputFiles()).columns == [
        "digest",
        "found",
    ]


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "a made-up test item of some length")]
    for items in ([], [(1, "short")]):
        filtered_df = decontamination.drop_contaminated(
            create_df(spark, rows), create_df(spark, items, BENCHMARK_ITEM_SCHEMA)
        )
        assert filtered_df.count() == 1
    assert decontamination.find_contamination(
        create_df(spark, []), create_df(spark, rows, BENCHMARK_ITEM_SCHEMA)
    ).isEmpty()


def test_flags_only_corpus_documents_containing_benchmark_items(spark, corpus_dir):
    items = [
        normalise(row["text"])
        for row in collect_rows(read_table(spark, corpus_dir, "benchmark"))
    ]
    texts = collect_sorted_tuples(
        read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, any(map(normalise(text).__contains__, items)))
        for doc_id, text in texts
    ]
    contamination_df = queries.benchmark_contamination(spark, corpus_dir)
    assert collect_sorted_tuples(contamination_df, "doc_id", "contaminated") == expected
    assert any(is_contaminated for _, is_contaminated in expected)
