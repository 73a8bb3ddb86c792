r"""Pre-tokenize UTF-8 text into pieces and encode each one separately with byte-level BPE.

A piece is either a special token or, in the text between special tokens, a match of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Piece boundaries depend only on a few surrounding characters, so they can be found in any window
with vectorised operations, without scanning the text from the start.
"""

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from retailflow.llm.batches import SLICE_SIZE, flatten_bytes

_LETTER, _NUMBER, _OTHER, _WHITE, _UNSEEN = range(5)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_MAX_CACHED_PIECES = 1 << 19
_MAX_CACHED_PIECE_BYTES = 64


def _byte_alphabet() -> str:
    """Map bytes to vocabulary characters: visible Latin-1 unchanged, the rest from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    latin1_chars = [chr(byte) for byte in range(256)]
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in latin1_chars
    )


BYTE_ALPHABET = _byte_alphabet()


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a byte-level BPE `tokenizers` file, by default `$TOKENIZER_DIR/byte_bpe_50k.json`.

    Its truncation and padding settings are never applied. Other tokenizer types raise `ValueError`.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not (
        isinstance(model, models.BPE)
        and not (model.dropout or model.ignore_merges)
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer


def special_tokens(tokenizer: Tokenizer) -> dict[bytes, int]:
    added_tokens = tokenizer.get_added_tokens_decoder()
    return {
        token.content.encode(): token_id for token_id, token in added_tokens.items()
    }


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the bytes of each token, indexed by token id."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}
    bytes_by_id = {
        token_id: content for content, token_id in special_tokens(tokenizer).items()
    }
    for token, token_id in tokenizer.get_vocab().items():
        if token_id not in bytes_by_id:
            bytes_by_id[token_id] = token.translate(char_to_byte).encode("latin-1")
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


class PieceCoder(Protocol):
    """Incrementally encodes bytes into token ids, one piece at a time."""

    def feed(self, data: bytes) -> list[int]:
        """Consume bytes of an incomplete piece and return any token ids that are already final."""

    def finish(self, data: bytes) -> list[int]:
        """Consume the last bytes of a piece and return its remaining token ids."""


class PreTokenizer:
    """Finds piece boundaries in UTF-8 text."""

    def __init__(self, tokenizer: Tokenizer):
        specials = sorted(special_tokens(tokenizer), key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, specials)) or b"(?!)")
        self._margin = 16 + max(map(len, specials), default=0)
        self._library = tokenizer.pre_tokenizer
        self._ascii = bytes(
            self._kind(code) if code < 128 else _UNSEEN for code in range(256)
        )
        self._beyond_ascii: dict[int, int] = {}

    def cuts(
        self, data: np.ndarray, offsets: np.ndarray, start: int, end: int
    ) -> np.ndarray:
        """Return the start positions of pieces in `data[start:end]`. Texts begin at `offsets`."""
        low = max(start - self._margin, 0)
        high = min(end + self._margin, len(data))
        while data[low] & 0xC0 == 0x80:
            low -= 1
        while high < len(data) and data[high] & 0xC0 == 0x80:
            high += 1
        window_offsets = offsets[
            np.searchsorted(offsets, low) : np.searchsorted(offsets, high)
        ]
        is_start = self._opens_piece(data[low:high], window_offsets - low)
        return np.flatnonzero(is_start[start - low : end - low]) + start

    def _opens_piece(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raw = data.tobytes()
        hard_boundary = np.zeros(len(data) + 1, bool)
        hard_boundary[[0, -1]] = hard_boundary[offsets] = True
        specials = [match.span() for match in self._special.finditer(raw)]
        specials = [
            (start, end)
            for start, end in specials
            if not hard_boundary[start + 1 : end].any()
        ]
        for start, end in specials:
            hard_boundary[start] = hard_boundary[end] = True

        char_classes = self._kinds(data, raw)
        is_start = hard_boundary.copy()
        is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            data[:-1] != ord(" ")
        )
        # The last character of a whitespace run starts a new piece when non-whitespace follows.
        is_whitespace = char_classes == _WHITE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundary[1:-1]
        )
        for _ in range(2):
            last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
        is_start[last_whitespace] = True

        for match in _CONTRACTION.finditer(raw):
            start, end = match.span()
            if is_start[start] and not hard_boundary[start + 1 : end].any():
                is_start[start + 1], is_start[end] = False, True
        for start, end in specials:
            is_start[start + 1 : end] = False
        return is_start

    def _kinds(self, data: np.ndarray, raw: bytes) -> np.ndarray:
        """Return, for each byte, the character class of the code point it belongs to."""
        char_classes = np.frombuffer(raw.translate(self._ascii), np.uint8).copy()
        non_ascii = np.flatnonzero(char_classes == _UNSEEN)
        codes = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        for code in set(unique_codes.tolist()) - self._beyond_ascii.keys():
            self._beyond_ascii[code] = self._kind(code)
        lookup = np.array(
            [self._beyond_ascii[code] for code in unique_codes.tolist()], np.uint8
        )
        char_classes[non_ascii] = np.repeat(
            lookup[inverse], 2 + (codes > 0x7FF) + (codes > 0xFFFF)
        )
        return char_classes

    def _kind(self, code: int) -> int:
        """Classify a code point by probing `tokenizers`, since classes vary by Unicode version."""
        for char_class, sample in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if len(self._library.pre_tokenize_str(sample + chr(code))) == 1:
                return char_class
        return _WHITE


class _PieceCache(dict):
    """Caches the packed token ids of recent short pieces, encoding on a cache miss."""

    def __init__(self, coder: PieceCoder):
        self._coder = coder

    def __missing__(self, piece: bytes) -> bytes:
        ids = array("i", self._coder.finish(piece)).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder:
    """Streams texts through a piece coder, one window of bytes at a time.

    A piece may span any number of windows, so working memory does not depend on a text's length.
    """

    def __init__(
        self, tokenizer: Tokenizer, coder: PieceCoder, window: int = SLICE_SIZE
    ):
        self._splitter = PreTokenizer(tokenizer)
        self._coder = coder
        self._window = window
        self._known = _PieceCache(coder)
        self._token_sizes = np.array(
            [len(token) for token in token_bytes(tokenizer)], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        data, offsets = flatten_bytes(texts)
        ids = np.concatenate(
            [np.asarray(chunk, np.int32) for chunk in self.stream(data, offsets)]
        )
        # Tokens cover the bytes without gaps, so their cumulative sizes locate each text's end.
        token_offsets = np.searchsorted(
            np.cumsum(self._token_sizes.take(ids)), offsets, "right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def stream(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[int] | np.ndarray]:
        """Yield chunks of token ids as soon as later bytes can no longer change them."""
        for start in range(0, len(data), self._window):
            end = min(start + self._window, len(data))
            splits = self._splitter.cuts(data, offsets, start, end)
            if len(splits):
                yield self._coder.finish(data[start : splits[0]].tobytes())
                yield self._whole_pieces(data, splits)
            yield self._coder.feed(
                data[splits[-1] if len(splits) else start : end].tobytes()
            )
        yield self._coder.finish(b"")

    def _whole_pieces(self, data: np.ndarray, splits: np.ndarray) -> np.ndarray:
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)
        pieces = pieces.dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = list(map(self._known.__getitem__, unique_pieces))
        offsets = np.cumsum([0, *map(len, packed_ids)], dtype=np.int32) // 4
        ids = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )
        return ids.take(pieces.indices).flatten().to_numpy()


class LibraryCoder:
    """Encodes complete pieces using the `tokenizers` library's model."""

    def __init__(self, tokenizer: Tokenizer):
        self._model = tokenizer.model
        self._specials = special_tokens(tokenizer)
        self._held = b""

    def feed(self, data: bytes) -> list[int]:
        self._held += data
        return []

    def finish(self, data: bytes) -> list[int]:
        piece, self._held = self._held + data, b""
        if piece in self._specials:
            return [self._specials[piece]]
        mapped_piece, _ = codecs.charmap_decode(piece, "strict", BYTE_ALPHABET)
        return [token.id for token in self._model.tokenize(mapped_piece)]
