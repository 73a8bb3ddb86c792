"""Cluster near-duplicate documents by the similarity of their word shingle sets.

Exact duplicates are collapsed first. Chosen-path trees over MinHash sketches then generate
candidate groups, each edge is verified against the full shingle sets, and connected components
form the clusters. Only spanning edges are written, never all pairs in a group.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import find_runs, sliced_udf, rebatch_by_key
from retailflow.llm.chosen_path import Forest, candidate_groups
from retailflow.llm.frames import (
    DIGEST_ROW_BYTES,
    broadcast_if_small,
    text_digest,
    text_or_empty,
)
from retailflow.llm.shingles import shingle_set, sketch, find_spanning_edges
from retailflow.operators.graph import connected_components
from retailflow.operators.joins import salted_join
from retailflow.sources.scratch import materialize, materialized

# Each text counts as at least this many shingles, which caps the number of short texts per block.
_MIN_TEXT_WEIGHT = 256
# Cells with more texts are split into buckets to spread large duplicate clusters across tasks.
_MIN_BUCKET_SIZE = 64
# About this many texts per bucket are replicated to another, to connect clusters across buckets.
_CROSS_BUCKET_SAMPLES = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their `shingle_words`-gram sets meet the forest's similarity threshold.

    Full sets are compared in blocks of about `block_shingles`, at most two blocks at a time.
    """

    shingle_words: int = 5
    forest: Forest = Forest()
    block_shingles: int = 1_000_000


def label_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    `component_id` is the smallest id in the connected component, and the row with that id is kept.
    Null or blank texts have no shingles or edges. Rows are matched on text alone, so duplicate rows
    get identical results, and a row with a null id gets its component's id, if there is one.
    """
    sketches = _compute_sketches(documents, similarity)
    canonical = _select_representatives(documents, sketches, similarity)
    labelled = salted_join(
        sketches, canonical, "digest", ["doc_id"], "left", counted_in="copies"
    )
    component_id = F.coalesce("leader_id", "doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the original rows that `label_duplicates` keeps, exactly one per component.

    Identical rows are deduplicated. Rows without words belong to no component and are all retained.
    """
    canonical = _select_representatives(
        documents, _compute_sketches(documents, similarity), similarity
    )
    canonical = broadcast_if_small(canonical, canonical.count(), DIGEST_ROW_BYTES)
    rows = documents.select(F.struct("*").alias("row"), "doc_id", text_digest())
    canonical_rows = rows.join(canonical.filter("leads"), "digest")
    canonical_rows = canonical_rows.filter(
        F.col("doc_id").eqNullSafe(F.col("leader_id"))
    )
    unmatched = rows.join(canonical, "digest", "anti")
    return unmatched.select("row.*").union(
        canonical_rows.dropDuplicates(["digest"]).select("row.*")
    )


def _compute_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch_texts = partial(_sketch_texts, shingle_words=similarity.shingle_words)
    summary = sliced_udf(sketch_texts, "n_shingles long, sketch binary")(
        text_or_empty("text")
    )
    rows = documents.select("doc_id", text_digest(), summary.alias("summary"))
    return materialize(rows.select("doc_id", "digest", "summary.*"), "sketches")


def _sketch_texts(texts: pa.Array, shingle_words: int) -> pa.StructArray:
    sets = (
        shingle_set(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
    )
    summaries = [(len(shingles), sketch(shingles)) for shingles in sets]
    return pa.array(
        summaries, pa.struct({"n_shingles": pa.int64(), "sketch": pa.binary()})
    )


@materialized("leaders")
def _select_representatives(
    documents: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per `digest` that has exact or near duplicates.

    `leader_id` is the smallest document id in the component, and `leads` marks one text with that
    id as canonical.
    """
    texts = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "sketch")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .sortWithinPartitions("digest")
    )
    texts = materialize(
        texts.withColumn("id", F.monotonically_increasing_id()), "distinct-texts"
    )
    cells = _build_candidate_groups(texts, similarity)
    members = (
        texts.join(_find_components(documents, cells, similarity), "id", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select(
            "digest",
            "doc_id",
            "copies",
            F.coalesce("component", "id").alias("component"),
        )
    )
    members = materialize(members, "duplicated-texts")
    min_member = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias(
        "first"
    )
    canonical = members.groupBy("component").agg(min_member, F.count("*").alias("size"))
    return salted_join(
        members, canonical, "component", ["digest"], counted_in="size"
    ).select(
        "digest",
        "copies",
        F.col("first.doc_id").alias("leader_id"),
        (F.col("first.digest") == F.col("digest")).alias("leads"),
    )


@materialized("cells")
def _build_candidate_groups(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find candidate groups and merge them into cells, since groups overlap heavily across trees.

    Returns one row per text and `cell`, with the cell's `size` and number of `blocks`. Merging is
    limited to one hop so that a long chain of groups does not collapse into a single cell.
    """
    groups = materialize(
        candidate_groups(texts, similarity.forest).distinct(), "candidate-groups"
    )
    min_groups = groups.groupBy("id").agg(F.min("group").alias("cell"))
    merged = groups.join(min_groups, "id").groupBy("group")
    merged = merged.agg(F.min("cell").alias("cell"), F.count("*").alias("size"))
    members = salted_join(groups, merged, "group", ["id"], counted_in="size").select(
        "cell", "id"
    )
    load = F.greatest("n_shingles", F.lit(_MIN_TEXT_WEIGHT)) / similarity.block_shingles
    loads = texts.select("id", "digest", F.least(load, F.lit(0.5)).alias("load"))
    members = materialize(members.distinct().join(loads, "id"), "cell-members")
    cell_sizes = members.groupBy("cell").agg(
        F.count("*").alias("size"), F.ceil(F.sum("load")).alias("blocks")
    )
    return salted_join(members, cell_sizes, "cell", ["id"], counted_in="size")


def _find_components(
    documents: DataFrame, cells: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `component` of each text `id` that has a verified edge in one of its cells.

    Large cells are first matched within buckets, which connects most texts into one component. Only
    the unmatched texts, those outside that component, are then compared with the other buckets.
    """
    cells = _with_bucket_count(cells)
    components = _components_from_edges(
        _find_edges_in_tiles(documents, cells, _bucket_tiles(), similarity)
    )
    split_cells = cells.filter(F.col("lots") > 1)
    if (
        split_cells.isEmpty()
        or (pending := _with_unmatched_texts(split_cells, components)).isEmpty()
    ):
        return components
    # Sizing buckets to the unmatched count caps replication at the cell's row count per block.
    new_edges = _find_edges_in_tiles(
        documents, _with_bucket_count(pending, "strays"), _unmatched_tiles(), similarity
    )
    return _components_from_edges(new_edges.union(components))


@materialized("components")
def _components_from_edges(links: DataFrame) -> DataFrame:
    return connected_components(links).toDF("id", "component")


def _with_bucket_count(cells: DataFrame, *min_size_cols: str) -> DataFrame:
    """Add the bucket count (`lots`). Bucket size grows with sqrt(cell size), up to one block."""
    bucket_size = F.greatest(F.lit(_MIN_BUCKET_SIZE), F.sqrt("size"), *min_size_cols)
    return cells.withColumn(
        "lots", F.greatest("blocks", F.ceil(F.col("size") / bucket_size))
    )


@materialized("unsettled-cells")
def _with_unmatched_texts(cells: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of cells that have texts outside their largest component.

    `is_stray` flags those texts, `strays` counts them, and `stray_blocks` is their block count.
    """
    members = cells.join(components, "id", "left")
    members = members.withColumn("component", F.coalesce("component", "id"))
    members = materialize(members, "divided-cells")
    component_stats = members.groupBy("cell", "size", "component").agg(
        F.sum("load").alias("load"), F.count("*").alias("texts")
    )
    largest = F.max(F.struct("load", "texts", "component"))
    cell_stats = component_stats.groupBy("cell", "size").agg(
        largest["component"].alias("largest"),
        (F.sum("texts") - largest["texts"]).alias("strays"),
        F.ceil(F.sum("load") - largest["load"]).alias("stray_blocks"),
    )
    cell_stats = materialize(cell_stats.filter(F.col("strays") > 0), "cell-outlines")
    members = salted_join(
        members.drop("size"), cell_stats, "cell", ["id"], counted_in="size"
    )
    return members.withColumn("is_stray", F.col("component") != F.col("largest"))


def _random_bucket(count_col: str, salt: str) -> Column:
    """Hash the text `id` with `salt` to a bucket index below the value of `count_col`."""
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.col(count_col))


def _all_buckets(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _bucket_tiles() -> Column:
    """Return the tile key of a text's primary bucket, plus a replica tile for sampled texts."""
    primary, replica = (
        F.xxhash64("cell", _random_bucket("lots", salt)) for salt in ("home", "away")
    )
    is_sampled = _random_bucket("size", "visit") < _CROSS_BUCKET_SAMPLES * F.col("lots")
    return F.when(
        is_sampled & (primary != replica), F.array(primary, replica)
    ).otherwise(F.array(primary))


def _unmatched_tiles() -> Column:
    """Return tile keys that pair each block of unmatched texts with every bucket in its cell."""
    bucket = _random_bucket("lots", "home")
    block = _random_bucket("stray_blocks", "tour")
    bucket_tiles = F.transform(
        _all_buckets("stray_blocks"), lambda n: F.xxhash64("cell", n, bucket)
    )
    block_tiles = F.transform(
        _all_buckets("lots"), lambda n: F.xxhash64("cell", block, n)
    )
    return F.when(
        F.col("is_stray"), F.array_union(bucket_tiles, block_tiles)
    ).otherwise(bucket_tiles)


def _find_edges_in_tiles(
    documents: DataFrame,
    members: DataFrame,
    tiles: Column,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Join `members` to their texts and return verified edges between texts that share a tile."""
    member_keys = members.select("digest", "id").distinct()
    member_keys = broadcast_if_small(member_keys, members.count(), DIGEST_ROW_BYTES)
    texts = documents.select(
        text_digest(), text_or_empty("text").cast("binary").alias("text")
    )
    texts = (
        texts.join(member_keys, "digest").select("id", "text").dropDuplicates(["id"])
    )
    rows = members.join(texts, "id").select(
        "id", "text", F.explode(tiles).alias("tile")
    )
    rows = rows.repartition("tile").sortWithinPartitions("tile")
    verify = partial(_verify_candidates, similarity=similarity)
    return materialize(rows.mapInArrow(verify, "a long, b long"), "confirmed-links")


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        ids, edges = batch["id"].to_numpy(), []
        for start, size in zip(*find_runs(batch["tile"].to_numpy())):
            texts = batch["text"].slice(start, size)
            sets = [
                shingle_set(text.as_py(), similarity.shingle_words) for text in texts
            ]
            tile_edges = find_spanning_edges(sets, similarity.forest.similarity_percent)
            edges += [(ids[start + a], ids[start + b]) for a, b in tile_edges]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )
