"""Store token ids in shards of fixed-size blocks, each transposed into planes and compressed.

The high bits of ids are far more predictable than the low bits, so bit or byte planes compress
better than contiguous ids. A shard has the following layout, with all numbers little-endian:

    chunks        one zstandard frame per plane for each block of ids, least significant first
    chunk index   uint64: the start offset of each frame, then the end offset of the last
    documents     an Arrow stream with the `doc_id` and `n_tokens` of each document
    trailer       see `_TRAILER`

The index lets a reader fetch any range of ids by decompressing only the blocks that contain it.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailflow.llm import task_files
from retailflow.llm.batches import SLICE_SIZE, iter_rows, find_runs, iter_slices
from retailflow.llm.frames import text_or_empty
from retailflow.llm.pieces import LibraryCoder, TextEncoder
from retailflow.llm.task_files import create, new_file_name, open_for_reading
from retailflow.sources import files

_MAGIC = b"TOKPLAN1"
# Ids per block, bytes per id, bits per plane, token count, chunk index offset, documents offset
# and magic bytes.
_TRAILER = "<IBBQQQ8s"
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


@dataclass(frozen=True)
class BlockLayout:
    """Layout for splitting ids into blocks, and blocks into bit planes or byte planes."""

    block_ids: int
    id_bytes: int
    plane_bits: int

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (1, 8)
            or not 1 <= self.id_bytes <= 4
            or self.block_ids < 1
        ):
            raise ValueError(f"Not a usable layout: {self}")

    @property
    def plane_count(self) -> int:
        return self.id_bytes * 8 // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> list[bytes]:
        planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T[: self.id_bytes]
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return [plane.tobytes() for plane in planes]

    def from_planes(self, planes: list[bytes], count: int) -> np.ndarray:
        rows = np.stack([np.frombuffer(plane, np.uint8) for plane in planes])
        if self.plane_bits == 1:
            rows = np.packbits(
                np.unpackbits(rows, axis=1, count=count), axis=0, bitorder="little"
            )
        ids = np.zeros(count, "<u4")
        for byte_index, row in enumerate(rows):
            ids |= row.astype("<u4") << 8 * byte_index
        return ids


class ShardWriter:
    """Appends documents to a stream, buffering one partial block and the index in memory."""

    def __init__(self, stream: pa.NativeFile, layout: BlockLayout):
        self.n_tokens = self.n_documents = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._open_block = np.empty(0, np.int32)
        self._frame_bounds = [0]
        self._documents: list[pa.RecordBatch] = []

    def add(self, doc_ids: pa.Array, token_counts: np.ndarray, ids: np.ndarray) -> None:
        self._documents.append(
            pa.record_batch([doc_ids, token_counts], schema=_DOCUMENTS)
        )
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)
        ids = np.concatenate([self._open_block, ids])
        block_size = self._layout.block_ids
        while len(ids) >= block_size:
            self._write_block(ids[:block_size])
            ids = ids[block_size:]
        self._open_block = ids

    def finish(self) -> None:
        if len(self._open_block):
            self._write_block(self._open_block)
        index = np.array(self._frame_bounds, "<u8").tobytes()
        layout = self._layout
        self._stream.write(index)
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(self._stream, _DOCUMENTS, options=options) as writer:
            writer.write_table(pa.Table.from_batches(self._documents).combine_chunks())
        metadata = (layout.block_ids, layout.id_bytes, layout.plane_bits, self.n_tokens)
        offsets = (self._frame_bounds[-1], self._frame_bounds[-1] + len(index))
        self._stream.write(struct.pack(_TRAILER, *metadata, *offsets, _MAGIC))

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in self._layout.to_planes(ids):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._frame_bounds.append(self._frame_bounds[-1] + len(frame))


class ShardReader:
    """Random-access shard reader. Raises an error on a truncated file or checksum mismatch."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_start = max(source.size() - struct.calcsize(_TRAILER), 0)
        trailer = self._read(trailer_start, source.size())
        if not trailer.endswith(_MAGIC):
            raise ValueError("Not a complete token shard")
        *layout, self.n_tokens, index_start, documents_start, _ = struct.unpack(
            _TRAILER, trailer
        )
        self.layout = BlockLayout(*layout)
        self.documents = pa.ipc.open_stream(
            self._read(documents_start, trailer_start)
        ).read_all()
        self._frame_bounds = np.frombuffer(
            self._read(index_start, documents_start), "<u8"
        ).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, relative to the start of this shard."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"The shard has {self.n_tokens} ids, so not {start} to {end}"
            )
        block_size = self.layout.block_ids
        blocks = map(self._block, range(start // block_size, -(-end // block_size)))
        return np.concatenate([np.empty(0, "<u4"), *blocks])[start % block_size :][
            : end - start
        ]

    def _block(self, index: int) -> np.ndarray:
        block_size = self.layout.block_ids
        plane_count = self.layout.plane_count
        bounds = self._frame_bounds[index * plane_count : (index + 1) * plane_count + 1]
        planes = [
            self._decompressor.decompress(self._read(*frame))
            for frame in pairwise(bounds)
        ]
        return self.layout.from_planes(
            planes, min(block_size, self.n_tokens - index * block_size)
        )

    def _read(self, start: int, end: int) -> bytes:
        return self._source.read_at(end - start, start)


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    block_size: int = 1 << 18,
    plane_bits: int = 8,
    shard_bytes: int = 256 << 20,
) -> None:
    """Encode each `text`, append `end_id`, and write all ids in ascending `doc_id` order.

    Rows are not deduplicated. A null or empty text produces only `end_id`. A null `doc_id` sorts
    first, and ties are broken by a hash of the text. Empty input produces no shards.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"Not a token id: {end_id}")
    max_id = max(end_id, *tokenizer.get_vocab().values())
    write_partition = partial(
        _write_shards,
        folder=task_files.prepare_folder(documents.sparkSession, folder),
        encoder=TextEncoder(tokenizer, LibraryCoder(tokenizer)),
        end_id=end_id,
        layout=BlockLayout(block_size, -(-max_id.bit_length() // 8), plane_bits),
        shard_bytes=shard_bytes,
    )
    # Sort before encoding, because range partitioning evaluates its input twice.
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    manifest = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", text_or_empty("text"))
        .mapInArrow(write_partition, "file string, n_documents long, n_tokens long")
    )
    task_files.commit_manifest(manifest, folder)


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shard's `path`, `n_documents`, `n_tokens` and global token offset `start`."""
    running_total = F.sum("n_tokens").over(Window.orderBy("file"))
    return task_files.read_manifest(spark, folder).select(
        F.concat(F.lit(f"{files.qualify_path(spark, folder)}/"), "file").alias("path"),
        "n_documents",
        "n_tokens",
        (running_total - F.col("n_tokens")).alias("start"),
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    The ids are packed as little-endian unsigned 32-bit integers, the format a trainer memory-maps.
    """
    shards = task_files.repartition_by_file(list_shards(spark, folder))
    return shards.mapInArrow(
        _read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_slices(batch["text"]):
            encoded = encoder.encode(texts)
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            # Copy the slice: a view would keep the batch's texts in memory until the shard closes.
            yield pa.concat_arrays([doc_ids[: len(texts)]]), np.diff(offsets) + 1, ids
            doc_ids = doc_ids[len(texts) :]


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    layout: BlockLayout,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    encoded_batches = _encode_batches(batches, encoder, end_id)
    for shard_index, first_batch in enumerate(encoded_batches):
        file_name = new_file_name(shard_index, ".tokens")
        with create(f"{folder}/{file_name}") as stream:
            shard = ShardWriter(stream, layout)
            for batch in chain([first_batch], encoded_batches):
                shard.add(*batch)
                if (
                    shard.n_tokens * layout.id_bytes + shard.n_documents * 16
                    >= shard_bytes
                ):
                    break
            shard.finish()
        row = {
            "file": file_name,
            "n_documents": shard.n_documents,
            "n_tokens": shard.n_tokens,
        }
        yield pa.RecordBatch.from_pylist([row])


def _read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in iter_rows(batches):
        with open_for_reading(entry["path"]) as source:
            shard = ShardReader(source)
            doc_ids = shard.documents["doc_id"].combine_chunks()
            doc_offsets = np.concatenate(
                [[0], np.cumsum(shard.documents["n_tokens"].to_numpy())]
            )
            for first_doc, count in zip(*find_runs(doc_offsets[1:] // SLICE_SIZE)):
                bounds = doc_offsets[first_doc : first_doc + count + 1]
                byte_offsets = (4 * (bounds - bounds[0])).astype(np.int32)
                buffers = [
                    None,
                    pa.py_buffer(byte_offsets),
                    pa.py_buffer(shard.ids(bounds[0], bounds[-1])),
                ]
                columns = {
                    "doc_id": doc_ids.slice(first_doc, count),
                    "start": entry["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(pa.binary(), count, buffers),
                }
                yield pa.record_batch(columns)
