import hashlib
import os
import random
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from retailflow.llm import bpe, queries
from retailflow.llm.pieces import (
    BYTE_ALPHABET,
    LibraryCoder,
    TextEncoder,
    load_tokenizer,
)
from tests.llm.support import EDGE_CASE_TEXTS, create_df
from tests.support.compare import collect_rows, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *(
        "'",
        "'s",
        "'t",
        "'re",
        "'ve",
        "'m",
        "'ll",
        "'d",
        "'S",
        "r",
        "l",
        "the",
        "12",
        "!",
        "é",
        "語",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\u0085",
        "\u001c",
        "²",
        "😀",
        "\u0301",
    ),
    *("<|endoftext|>", "<|end", "oftext|>", "\U00016d43"),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


def encode_with_reference(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def transducer(tokenizer):
    return bpe.MergeTransducer(tokenizer)


@pytest.fixture(scope="module")
def encoders(tokenizer, transducer):
    streaming_encoders = [
        TextEncoder(tokenizer, transducer, window) for window in (1, 7, 1 << 20)
    ]
    return [*streaming_encoders, TextEncoder(tokenizer, LibraryCoder(tokenizer), 11)]


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=4))
def test_token_ids_match_reference_for_any_window_size(tokenizer, encoders, texts):
    expected = [encode_with_reference(tokenizer, text) for text in texts]
    for encoder in encoders:
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize(
    "letters", ["a", "ab", "ethaoinsr", "=-", "0123", "ÃÂ", "語日本"]
)
def test_streams_long_word_with_bounded_buffer(tokenizer, transducer, letters):
    word = "".join(random.Random(1).choices(letters, k=20_000))
    ids, buffered_bytes = [], 0
    for chunk in batched(word.encode(), 333):
        stable_ids = transducer.feed(bytes(chunk))
        buffered_bytes += len(chunk) - sum(
            len(tokenizer.id_to_token(token)) for token in stable_ids
        )
        assert buffered_bytes <= transducer.capacity < 2_000
        ids += stable_ids
    assert ids + transducer.finish(b"") == encode_with_reference(tokenizer, word)


def build_small_tokenizer(merges: list[tuple[str, str]]) -> Tokenizer:
    tokens = [*BYTE_ALPHABET, *dict.fromkeys(left + right for left, right in merges)]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def test_lookahead_accounts_for_leftward_merge_chains():
    chained = build_small_tokenizer([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")])
    assert chained.encode("abcd").tokens == ["ab", "cd"]
    assert chained.encode("abcde").tokens == ["a", "bc", "de"]
    assert bpe.MergeTransducer(chained).lookahead == 4
    unchained = build_small_tokenizer([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")])
    assert bpe.MergeTransducer(unchained).lookahead == 1


@pytest.mark.parametrize("seed", range(20))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 12:
        left, right = (rng.choice(tokens[: rng.choice([3, 6, 99])]) for _ in range(2))
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    tokenizer = build_small_tokenizer(merges)
    lookahead = bpe.MergeTransducer(tokenizer).lookahead
    text = "".join(rng.choices("abc", k=300))
    final_offsets = tokenizer.encode(text).offsets
    for prefix_len in range(len(text)):
        prefix_offsets = tokenizer.encode(text[:prefix_len]).offsets
        stable_offsets = [
            (start, end)
            for start, end in prefix_offsets
            if end + lookahead <= prefix_len
        ]
        assert stable_offsets == final_offsets[: len(stable_offsets)]


def test_rejects_non_streamable_tokenizers():
    with pytest.raises(ValueError, match="one merge"):
        bpe.MergeTransducer(build_small_tokenizer([("ab", "a"), ("a", "b")]))
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_incremental_decoding_matches_batch_decoding(tokenizer):
    decoder = bpe.TextDecoder(tokenizer)
    rng = np.random.default_rng(0)
    emitted = [
        decoder.feed(np.array([token]))
        for token in encode_with_reference(tokenizer, "😀")
    ]
    assert emitted == ["", "😀"]
    for ids in rng.integers(0, 300, (200, 12)):
        text = (
            "".join(decoder.feed(ids[n : n + 1]) for n in range(len(ids)))
            + decoder.finish()
        )
        assert text == tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def test_edge_case_and_long_texts_round_trip_exactly(spark, tokenizer):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [*EDGE_CASE_TEXTS, "It's <|endoftext|> here", "so long, é" * 220_000]
    result = collect_rows(
        queries.encode_documents(create_df(spark, [*enumerate(texts), (4, texts[4])]))
    )
    assert len(result) == len(texts) + 1
    for row in result:
        text = texts[row["doc_id"]] or ""
        ids = encode_with_reference(tokenizer, text)
        assert (row["ids"], row["n_tokens"]) == (ids, len(ids))
        assert row["ids_sha256"] == sha256_hex(",".join(map(str, ids)))
        assert row["decoded_sha256"] == sha256_hex(text)
    assert queries.encode_documents(create_df(spark, [])).isEmpty()


def test_null_text_encodes_to_empty_and_decode_skips_invalid_ids(spark, tokenizer):
    texts_df = create_df(spark, [(1, None), (2, "a b")])
    assert collect_sorted_tuples(texts_df.select(bpe.encode("text", tokenizer))) == [
        ([],),
        ([64, 275],),
    ]
    ids_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 99_999, 65],)], "ids array<long>"
    )
    assert collect_sorted_tuples(ids_df.select(bpe.decode("ids", tokenizer))) == [
        ("",),
        ("ab",),
    ]
