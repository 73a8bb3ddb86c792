"""Streaming byte-level BPE encoder and decoder.

Later bytes can change earlier tokens, but only as far back as the merge list's lookahead (Berglund
and van der Merwe, 2023). The encoder therefore emits each token once that many bytes follow it, so
its buffer stays bounded even for a gigabyte-long word.
"""

import codecs
import heapq
import json
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from retailflow.functions.columns import ColumnOrName, as_column
from retailflow.llm.batches import SLICE_SIZE, flatten_bytes, sliced_udf
from retailflow.llm.frames import text_or_empty
from retailflow.llm.pieces import (
    BYTE_ALPHABET,
    TextEncoder,
    special_tokens,
    token_bytes,
)

# A merge rule as (left, right, merged) token IDs.
Merge = tuple[int, int, int]


def encode(text: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Encode the full text to the same IDs as the `tokenizers` library, adding no special tokens.

    Special tokens already in the text map to their own IDs. Null or empty text produces no IDs.
    """
    encoder = TextEncoder(tokenizer, MergeTransducer(tokenizer))
    return sliced_udf(encoder.encode, "array<int>")(text_or_empty(text))


def decode(ids: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Decode an array of token IDs to text, including special tokens.

    Null and unknown IDs are skipped, a null array decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    return sliced_udf(TextDecoder(tokenizer).decode, "string")(
        as_column(ids).cast("array<int>")
    )


def round_trip(text: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Encode and decode text, returning a struct of the token `ids` and the `decoded` text.

    Unlike chaining `encode` and `decode`, this needs only one Python worker per task.
    """
    encoder = TextEncoder(tokenizer, MergeTransducer(tokenizer))
    decoder = TextDecoder(tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    return sliced_udf(encode_and_decode, "ids array<int>, decoded string")(
        text_or_empty(text)
    )


def required_lookahead(merges: Sequence[Merge], token_sizes: Sequence[int]) -> int:
    """Return the number of bytes that must follow a token before further input cannot change it.

    Tokenization is unstable at the end of the input read so far. Merges apply in order, and each
    can extend the unstable region to its left token if its right token starts with the token that
    most recently became unstable. The lookahead is the byte length of the longest such chain.
    """
    merged_ids = {merged for _, _, merged in merges}
    left_child: dict[int, int] = {}
    chain_lengths: dict[int, int] = {}
    for left, right, merged in merges:
        out_of_order = any(
            part in merged_ids and part not in left_child for part in (left, right)
        )
        if out_of_order or merged in left_child:
            raise ValueError(
                "Each token must come from one merge, before any merge that uses it"
            )
        right_chain_length = chain_lengths.get(right, 0)
        prefix = right
        while prefix in left_child:
            prefix = left_child[prefix]
            right_chain_length = max(right_chain_length, chain_lengths.get(prefix, 0))
        chain_lengths[left] = max(
            chain_lengths.get(left, 0), right_chain_length + token_sizes[left]
        )
        left_child[merged] = left
    return max(chain_lengths.values(), default=0)


class MergeTransducer:
    """Incremental BPE encoder that reads a pre-token in chunks and emits tokens once stable."""

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        ids = model["vocab"]
        merges = [
            (ids[left], ids[right], ids[left + right])
            for left, right in model["merges"]
        ]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._results = [merged for _, _, merged in merges]
        self._byte_ids = [ids[character] for character in BYTE_ALPHABET]
        self._sizes = [len(token) for token in token_bytes(tokenizer)]
        self._specials = special_tokens(tokenizer)
        self.lookahead = required_lookahead(merges, self._sizes)
        # Sized so that at least three quarters of a full buffer can be emitted as stable tokens.
        self.capacity = 4 * (self.lookahead + max(self._sizes))
        self._held = b""

    def feed(self, data: bytes) -> list[int]:
        """Consume a non-final chunk of a pre-token and return the IDs of the stable tokens."""
        stable_ids, offset = [], 0
        while len(self._held) + len(data) - offset > self.capacity:
            free_bytes = self.capacity - len(self._held)
            buffer = self._held + data[offset : offset + free_bytes]
            emitted_bytes = 0
            for token in self._merge(buffer):
                if emitted_bytes + self._sizes[token] > self.capacity - self.lookahead:
                    break
                emitted_bytes += self._sizes[token]
                stable_ids.append(token)
            self._held, offset = buffer[emitted_bytes:], offset + free_bytes
        self._held += data[offset:]
        return stable_ids

    def finish(self, data: bytes) -> list[int]:
        """Consume the final chunk of a pre-token, flush the buffer and return the remaining IDs."""
        stable_ids = self.feed(data)
        tail, self._held = self._held, b""
        return stable_ids + (
            [self._specials[tail]] if tail in self._specials else self._merge(tail)
        )

    def _merge(self, data: bytes) -> list[int]:
        """Apply merges by rank, leftmost first. Tokens are indexed by start and end byte offset."""
        get_rank, sizes = self._ranks.get, self._sizes
        by_start = [*map(self._byte_ids.__getitem__, data), None]
        by_end = [None, *by_start]
        ranks = map(get_rank, pairwise(by_start))
        heap = sorted(
            [(rank, pos) for pos, rank in enumerate(ranks, 1) if rank is not None]
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            left, right = by_end[pos], by_start[pos]
            if get_rank((left, right)) != rank:
                continue
            start, end = pos - sizes[left], pos + sizes[right]
            by_start[start] = by_end[end] = merged = self._results[rank]
            by_start[pos] = None
            if (rank := get_rank((by_end[start], merged))) is not None:
                heapq.heappush(heap, (rank, start))
            if (rank := get_rank((merged, by_start[end]))) is not None:
                heapq.heappush(heap, (rank, end))
        return [token for token in by_start if token is not None]


class TextDecoder:
    """Incremental token decoder that buffers at most one incomplete UTF-8 character."""

    def __init__(self, tokenizer: Tokenizer):
        self._bytes = pa.array(token_bytes(tokenizer), pa.large_binary())
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        """Decode a chunk of token IDs and return the newly completed characters."""
        data, _ = flatten_bytes(
            self._bytes.take(ids[(ids >= 0) & (ids < len(self._bytes))])
        )
        return self._characters.decode(data.tobytes())

    def finish(self) -> str:
        """Flush the decoder, returning U+FFFD if an incomplete character remains."""
        return self._characters.decode(b"", final=True)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        texts = []
        for row in np.split(
            ids, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )[:-1]:
            chunks = [
                self.feed(row[i : i + SLICE_SIZE])
                for i in range(0, len(row), SLICE_SIZE)
            ]
            texts.append("".join(chunks) + self.finish())
        return pa.array(texts, pa.string())
