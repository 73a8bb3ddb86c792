"""Word shingle sets, MinHash sketches and exact Jaccard matching within small groups."""

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from retailflow.llm.batches import find_runs

SKETCH_TOKENS = 128
_SHINGLE_BATCH_SIZE = 2048


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix finaliser, a 64-bit bijection where each bit depends on all input bits."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


# Multiplying by an odd number permutes 32-bit hashes, so each multiplier is a MinHash permutation.
_MINHASH_MULTIPLIERS = (
    mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of `size`-word shingles, after ASCII lowercasing.

    Words are split on ASCII whitespace. A shorter text yields one shingle, unless it has no words.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    num_shingles = max(len(word_hashes) - size + 1, 1)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(size, len(word_hashes))):
        hashes = mix64(hashes) + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def sketch(shingles: np.ndarray) -> bytes:
    """Return a MinHash sketch: a one-byte hash of each of `SKETCH_TOKENS` permutation minima."""
    minima = np.full(SKETCH_TOKENS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
        minima = np.minimum(minima, (batch[:, None] * _MINHASH_MULTIPLIERS).min(axis=0))
    return mix64(minima.astype(np.uint64)).astype(np.uint8).tobytes()


def find_spanning_edges(
    sets: Sequence[np.ndarray], min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield `(root, member)` edges linking each set to the first set in its connected component.

    Two sets are adjacent if their exact Jaccard similarity is at least `min_percent` percent. Each
    set is compared only with unvisited sets, so a group of duplicates takes a single pass.
    """
    sizes = np.array([len(s) for s in sets])
    bitsets = _shared_shingle_bitsets(sets)
    unvisited = np.arange(len(sets))
    while len(unvisited):
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            current = frontier.pop()
            nonzero = np.flatnonzero(bitsets[:, current])
            intersection = (
                bitsets[np.ix_(nonzero, unvisited)] & bitsets[nonzero, current, None]
            )
            overlap = np.bitwise_count(intersection).sum(axis=0, dtype=np.int64)
            similar = 100 * overlap >= min_percent * (
                sizes[current] + sizes[unvisited] - overlap
            )
            matches, unvisited = unvisited[similar].tolist(), unvisited[~similar]
            frontier += matches
            yield from ((root, member) for member in matches)


def _shared_shingle_bitsets(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitset column per set over the shingles in multiple sets, most frequent first."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.arange(len(sets)).repeat([len(s) for s in sets])[order]
    _, doc_freqs = find_runs(shingles[order])
    ranks = (
        np.argsort(np.argsort(-doc_freqs, kind="stable"))
        .astype(np.uint64)
        .repeat(doc_freqs)
    )
    num_shared = np.count_nonzero(doc_freqs > 1)
    set_ids = set_ids[ranks < num_shared]
    ranks = ranks[ranks < num_shared]
    bitsets = np.zeros((num_shared // 64 + 1, len(sets)), np.uint64)
    np.bitwise_or.at(bitsets, (ranks // 64, set_ids), 1 << ranks % 64)
    return bitsets
