"""Find documents that contain a test item, exactly or within a maximum edit distance.

An item that allows k edits is split into k + 1 pieces, so any occurrence matches at least one piece
exactly. An Aho-Corasick automaton finds all exact piece matches in a single pass. Most hits are
false positives, so each is first checked against its section, a run of pieces that fits in one
machine word: by the same pigeonhole argument, some section has fewer edits than pieces (Navarro and
Baeza-Yates, 1999). The remaining hits are verified against the full item. Both checks use Myers'
bit-parallel edit distance, and neither produces false negatives.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import sliced_udf
from retailflow.llm.frames import (
    DIGEST_ROW_BYTES,
    broadcast_if_small,
    text_digest,
    text_or_empty,
)
from retailflow.operators.joins import salted_join, union_all
from retailflow.sources.scratch import materialize, materialized

_MATCHES = "array<struct<distance int, item_id long>>"
_ARROW_MATCHES = pa.list_(pa.struct({"distance": pa.int32(), "item_id": pa.int64()}))
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_WORD_BITS = 32
_HIT_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class MatchRules:
    """Settings for matching items, with lengths in characters after `normalise`.

    An item matches within an edit distance of `error_percent` of its length. Items shorter than
    `min_item_chars` are ignored, as they could match any text by chance. Items are sent to the
    executors in blocks of about `block_chars`, and the documents are scanned once per block.
    """

    error_percent: int = 10
    min_item_chars: int = 20
    block_chars: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 50 or self.min_item_chars < 1:
            raise ValueError(f"Not usable for matching: {self}")


def find_contamination(
    documents: DataFrame, items: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return each document's `doc_id` and the items (`item_id`, `text`) found in its `text`.

    `matches` holds each matched item's minimum `distance` and `item_id`, sorted by distance and
    then id. Null text on either side never matches. Duplicate documents each produce a row,
    duplicate items are listed once, and null ids are preserved.
    """
    first_block, *other_blocks = _split_item_blocks(items, rules)
    results = documents.select(
        "doc_id", text_digest(), _match_items(first_block, rules).alias("matches")
    )
    if other_blocks:
        contaminated = _find_contaminated_texts(documents, other_blocks, rules)
        results = salted_join(results, contaminated, "digest", ["doc_id"], "left")
        results = results.withColumn(
            "matches", F.coalesce(F.concat("matches", "found"), "matches")
        )
    return results.select(
        "doc_id", F.sort_array(F.array_distinct("matches")).alias("matches")
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows of `documents`, unchanged, for which `find_contamination` finds no match."""
    first_block, *other_blocks = _split_item_blocks(items, rules)
    if other_blocks:
        contaminated = _find_contaminated_texts(documents, other_blocks, rules).select(
            "digest"
        )
        contaminated = broadcast_if_small(
            contaminated, contaminated.count(), DIGEST_ROW_BYTES
        )
        # If the join shuffles, adaptive query execution splits partitions skewed by duplicates.
        keyed_docs = documents.select(F.struct("*").alias("row"), text_digest())
        documents = keyed_docs.join(contaminated, "digest", "anti").select("row.*")
    return documents.filter(F.size(_match_items(first_block, rules)) == 0)


def normalise(text: str) -> str:
    """Case-fold the text and collapse runs of whitespace and ASCII punctuation to one space."""
    return " ".join(
        text.casefold().encode().translate(_PUNCTUATION_TO_SPACE).decode().split()
    )


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between `pattern` and any substring of `text`."""
    if pattern in text:
        return 0
    masks = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    length = len(pattern)
    return min(
        _myers((masks[c] for c in text), length, (1 << length) - 1), default=length
    )


def _myers[Bits: (int, np.ndarray)](
    match_masks: Iterable[Bits], length: Bits, all_ones: Bits
) -> Iterator[Bits]:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    `match_masks` holds one bitmask per text character, marking where it occurs in the pattern
    (Myers, 1999). Pass integers for one pattern of any length, or arrays to vectorise over many
    short patterns.
    """
    v_pos = all_ones
    v_neg = all_ones ^ all_ones
    distance = length
    last_bit = length - 1
    for match_mask in match_masks:
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance = distance + (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        h_pos, h_neg = h_pos << 1, h_neg << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & all_ones
        v_neg = h_pos & diag_zero & all_ones
        yield distance


class ItemIndex:
    """Search index over the pieces and sections of a block of (id, text) items."""

    def __init__(self, items: Iterable[tuple[int | None, str]], rules: MatchRules):
        normalised_items = ((item_id, normalise(text)) for item_id, text in items)
        self._items = [
            (item_id, text, len(text) * rules.error_percent // 100)
            for item_id, text in normalised_items
            if len(text) >= rules.min_item_chars
        ]
        sections = []
        section_texts = []
        pieces = []
        pieces_by_text = defaultdict(list)
        for item_idx, (_, text, max_edits) in enumerate(self._items):
            for spans in _sections(len(text), max_edits):
                section_start = spans[0][0]
                section_end = spans[-1][1]
                for start, end in spans:
                    pieces_by_text[text[start:end]].append(len(pieces))
                    pieces.append((len(sections), end - 1 - section_start))
                sections.append(
                    (
                        item_idx,
                        section_start,
                        section_end - section_start,
                        len(spans) - 1,
                    )
                )
                section_texts.append(text[section_start:section_end])
        # One row per piece: section index, offset of its last character within the section.
        self._pieces = np.array(pieces, np.int32).reshape(-1, 2)
        # One row per section: item index, start offset within the item, length, maximum edits.
        self._sections = np.array(sections, np.int32).reshape(-1, 4)
        self._masks = np.zeros((len(sections), 64), np.uint32)
        for masks, text in zip(self._masks, section_texts):
            np.bitwise_or.at(
                masks, _coarse_codes(text), 1 << np.arange(len(text), dtype=np.uint32)
            )
        self._automaton = ahocorasick.Automaton()
        for piece_text, piece_indices in pieces_by_text.items():
            self._automaton.add_word(piece_text, piece_indices)
        self._automaton.make_automaton()

    def search(self, batch: pa.Array) -> pa.Array:
        """Return the matching items and their edit distances for each text."""
        texts = [normalise(text) for text in batch.to_pylist()]
        matches = [[] for _ in texts]
        for (row, item_idx), starts in self._likely_places(texts).items():
            item_id, pattern, max_edits = self._items[item_idx]
            spans = _merge_spans(sorted(starts), max_edits, len(pattern) + max_edits)
            distance = min(
                min_edit_distance(pattern, texts[row][a:b]) for a, b in spans
            )
            if distance <= max_edits:
                matches[row].append({"distance": distance, "item_id": item_id})
        return pa.array(matches, _ARROW_MATCHES)

    def _likely_places(self, texts: list[str]) -> dict[tuple[int, int], set[int]]:
        """Map (row, item index) to candidate start offsets, using hits whose section matches."""
        joined_text = "\n".join(texts)
        codes = _coarse_codes(joined_text)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        hits = self._automaton.iter(joined_text) if self._items else ()
        packed_hits = (end << 32 | piece for end, pieces in hits for piece in pieces)
        candidates = defaultdict(set)
        while len(
            hit_batch := np.fromiter(islice(packed_hits, _HIT_BATCH_SIZE), np.int64)
        ):
            ends, (sections, end_offsets) = (
                hit_batch >> 32,
                self._pieces[hit_batch & 0xFFFFFFFF].T,
            )
            is_match = self._section_matches(codes, sections, ends - end_offsets)
            rows = np.searchsorted(text_starts, ends[is_match], "right") - 1
            item_indices, section_offsets = self._sections[sections[is_match], :2].T
            starts = (
                (ends - end_offsets)[is_match] - section_offsets - text_starts[rows]
            )
            for row, item_idx, start in zip(
                rows.tolist(), item_indices.tolist(), starts.tolist()
            ):
                candidates[row, item_idx].add(start)
        return candidates

    def _section_matches(
        self, codes: np.ndarray, sections: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        lengths, max_edits = np.ascontiguousarray(
            self._sections[sections, 2:].T, np.uint32
        )
        mask_offsets, starts = (
            sections.astype(np.int64) * self._masks.shape[1],
            starts - max_edits,
        )
        steps = range((lengths + 2 * max_edits).max())
        match_masks = (
            self._masks.take(mask_offsets + codes.take(starts + n, mode="clip"))
            for n in steps
        )
        min_distances = lengths.copy()
        for distance in _myers(match_masks, lengths, ~np.zeros_like(lengths)):
            np.minimum(min_distances, distance, out=min_distances)
        return min_distances <= max_edits


def _sections(length: int, max_edits: int) -> Iterator[tuple[tuple[int, int], ...]]:
    """Group an item's piece spans into sections that fit a machine word, truncating long pieces."""
    bounds = [length * n // (max_edits + 1) for n in range(max_edits + 2)]
    spans = [(start, min(end, start + _WORD_BITS)) for start, end in pairwise(bounds)]
    return batched(spans, _WORD_BITS // max(end - start for start, end in spans))


def _coarse_codes(text: str) -> np.ndarray:
    """Return the low six bits of each code point. Collisions can only add false positives."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4] & 63


def _merge_spans(positions: Sequence[int], before: int, after: int) -> list[list[int]]:
    spans = []
    for position in positions:
        if not spans or position - before > spans[-1][1]:
            spans.append([max(position - before, 0), 0])
        spans[-1][1] = position + after
    return spans


def _split_item_blocks(items: DataFrame, rules: MatchRules) -> list[DataFrame]:
    """Split the deduplicated items into one or more blocks small enough to send to every task."""
    items = items.select(
        F.col("item_id").cast("long"), text_or_empty("text").alias("text")
    )
    items = items.distinct()
    n_blocks = -(
        -(items.agg(F.sum(F.length("text"))).first()[0] or 1) // rules.block_chars
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.filter(block_id == i) for i in range(n_blocks)]


def _match_items(block: DataFrame, rules: MatchRules) -> Column:
    """Build a column listing the items from one block that are found in `text`."""
    return sliced_udf(ItemIndex(block.collect(), rules).search, _MATCHES)(
        text_or_empty("text")
    )


@materialized("leaking-texts")
def _find_contaminated_texts(
    documents: DataFrame, blocks: list[DataFrame], rules: MatchRules
) -> DataFrame:
    """Return the `digest` of each text containing items from `blocks`, with its matches in `found`.

    Each pass materializes only its matches, so extra blocks rescan the texts but never copy them.
    """

    def find_block_matches(block: DataFrame) -> DataFrame:
        matches = documents.select(
            "text", F.explode(_match_items(block, rules)).alias("match")
        )
        return materialize(matches.select(text_digest(), "match").distinct(), "leaks")

    return (
        union_all(map(find_block_matches, blocks))
        .groupBy("digest")
        .agg(F.collect_set("match").alias("found"))
    )
