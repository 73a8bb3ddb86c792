import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from retailflow.llm import queries, token_store
from retailflow.llm.token_store import BlockLayout, ShardReader, ShardWriter
from tests.llm.support import EDGE_CASE_TEXTS, create_df, generate_text, write_corpus
from tests.support.compare import collect_rows, collect_sorted_tuples


def serialize_shard(ids: np.ndarray, layout: BlockLayout) -> bytes:
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, layout)
    for doc_id, token_ids in enumerate(np.array_split(ids, 3)):
        writer.add(pa.array([doc_id]), np.array([len(token_ids)]), token_ids)
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bytes", [1, 2, 3, 4])
def test_token_id_ranges_round_trip(plane_bits, id_bytes):
    ids = np.random.default_rng(0).integers(
        0, min(256**id_bytes, 2**31), 1000, np.int32
    )
    shard = ShardReader(
        pa.BufferReader(serialize_shard(ids, BlockLayout(77, id_bytes, plane_bits)))
    )
    assert shard.documents["n_tokens"].to_pylist() == [334, 333, 333]
    for start, end in [
        (0, 1000),
        (0, 0),
        (76, 78),
        (77, 154),
        (999, 1000),
        (1000, 1000),
    ]:
        assert shard.ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        shard.ids(0, 1001)


def test_to_planes_splits_ids_by_byte_or_bit_position():
    ids = np.array([0x0102, 0x0304, 0x0505])
    assert BlockLayout(8, 2, 8).to_planes(ids) == [b"\x02\x04\x05", b"\x01\x03\x05"]
    assert BlockLayout(8, 2, 1).to_planes(ids)[:3] == [b"\x20", b"\x80", b"\x60"]


def test_corruption_is_detected_and_isolated_to_its_block():
    ids = np.random.default_rng(0).integers(0, 50_000, 1000)
    # Deliberately corrupted for the test.
    content = bytearray(serialize_shard(ids, BlockLayout(100, 2, 8)))
    content[50] ^= 1
    shard = ShardReader(pa.BufferReader(bytes(content)))
    assert shard.ids(100, 1000).tolist() == ids[100:].tolist()
    with pytest.raises(zstandard.ZstdError):
        shard.ids(0, 1)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(bytes(content[:-1])))


def test_documents_are_contiguous_and_ordered_by_id_across_shards(
    spark, tmp_path, tokenizer
):
    # By default, Spark would coalesce this small input into one partition and write one shard.
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 200) for _ in range(400)),
        "so long " * 300_000,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected, start = [], 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    data_dir = write_corpus(tmp_path / "data", documents=rows)
    assert (
        collect_sorted_tuples(
            queries.token_file_round_trip(spark, data_dir, f"{tmp_path}/my out")
        )
        == expected
    )
    assert len(list(tmp_path.glob("my out/*.tokens"))) > 1


def test_stores_duplicate_rows_and_ignores_shards_from_failed_attempts(
    spark, tmp_path, tokenizer
):
    documents_df = create_df(spark, [(7, "a"), (7, "a"), (None, "b"), (7, "a")])
    token_store.write_tokens(
        documents_df, str(tmp_path), tokenizer, 70_000, plane_bits=1
    )
    shutil.copy(
        next(tmp_path.glob("*.tokens")), tmp_path / "shard-00000000-000000-lost.tokens"
    )
    stored_rows = collect_rows(
        token_store.read_tokens(spark, str(tmp_path)).orderBy("start")
    )
    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in stored_rows
    ]
    assert actual == [(None, [65, 70_000]), *[(7, [64, 70_000])] * 3]
    with pytest.raises(AnalysisException, match="already exists"):
        token_store.write_tokens(documents_df, str(tmp_path), tokenizer, 2)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert queries.token_file_round_trip(spark, write_corpus(tmp_path)).isEmpty()
