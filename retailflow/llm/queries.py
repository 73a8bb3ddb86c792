"""Queries that apply the corpus operators to a folder's tables and return auditable results."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from retailflow.llm import (
    bpe,
    chat,
    decontamination,
    language_id,
    lm_scoring,
    near_duplicates,
    quality,
    token_store,
    url_filter,
    warc,
)
from retailflow.llm.batches import iter_rows, to_record_batches
from retailflow.llm.chat import parse_turns, unescape
from retailflow.llm.frames import broadcast_if_small, read_table
from retailflow.llm.pieces import load_tokenizer
from retailflow.llm.url_filter import ALLOW, BLOCK, Rule
from retailflow.sources.scratch import materialize, output_folder

END_OF_DOCUMENT_ID = 2
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

_TRANSCRIPT_DIGEST = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = lm_scoring.fit_model(documents.where(~held_out))
    return lm_scoring.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_documents(read_table(spark, data_dir, "documents")).drop("ids")


def encode_documents(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each row's token `ids`, with digests to verify that they decode to its text."""
    round_trip = bpe.round_trip("text", load_tokenizer(tokenizer_path)).alias("both")
    encoded = documents.select("doc_id", round_trip).select("doc_id", "both.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using two-word shingles and 0.8 similarity."""
    config = near_duplicates.SimilarityConfig(shingle_words=2)
    return near_duplicates.label_duplicates(
        read_table(spark, data_dir, "documents"), config
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and read the records back, failing on any corrupt record."""
    folder = output_folder(spark, output_dir)
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    error_message = F.concat_ws(": ", "path", "offset", "error")
    records = warc.read_archives(spark, folder, payloads=False)
    valid_df = records.where(
        F.assert_true(F.col("error").isNull(), error_message).isNull()
    )
    return valid_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    documents = read_table(spark, data_dir, "documents")
    metrics = quality.assess_quality(
        "text", "lang", quality.fit_profiles(documents)
    ).alias("found")
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    fields = [*count_fields, "base_failed", "kept", "class_distance", "word_distance"]
    return documents.select("doc_id", metrics).select(
        "doc_id", *(f"found.{f}" for f in fields)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    closest = F.get("matches", 0)
    return decontamination.find_contamination(documents, items).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        closest["item_id"].alias("closest_item"),
        closest["distance"].cast("long").alias("edit_distance"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on 3/4 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    prediction = language_id.identify_language(
        "text", language_id.fit_languages(documents.where(~held_out))
    )
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token shards and read back each document's offset and checksum."""
    folder = output_folder(spark, output_dir)
    documents = read_table(spark, data_dir, "documents")
    token_store.write_tokens(documents, folder, load_tokenizer(), END_OF_DOCUMENT_ID)
    tokens = token_store.read_tokens(spark, folder)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to host reputation."""
    return url_filter.classify_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format plain `text` turns, then parse and hash each conversation's formatted output.

    Digests must be computed sequentially, so conversations formatted across several tasks are
    shuffled again to stream their segments through a single task in order.
    """
    turns = turns.select(
        "conv_id", "turn", "role", chat.text_parts("text").alias("parts")
    )
    split_ids = materialize(
        chat.find_multi_section_conversations(turns).toDF("divided"),
        "long-conversations",
    )
    split_ids = broadcast_if_small(split_ids, split_ids.count(), 64)

    def format_subset(how: str) -> DataFrame:
        subset = turns.join(
            split_ids, F.col("conv_id").eqNullSafe(F.col("divided")), how
        )
        return chat.format_conversations(subset)

    def compute_digests(segments: DataFrame) -> DataFrame:
        projected = segments.select("conv_id", "text", "loss_spans")
        return projected.mapInArrow(
            _digest_transcripts, from_arrow_schema(_TRANSCRIPT_DIGEST)
        )

    sort_keys = ["conv_id", F.asc_nulls_last("section"), "segment"]
    repartitioned = (
        format_subset("semi").repartition("conv_id").sortWithinPartitions(*sort_keys)
    )
    return compute_digests(format_subset("anti")).union(compute_digests(repartitioned))


def _is_held_out(folds: int) -> Column:
    """Return whether `doc_id` hashes to the held-out fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)


def _digest_transcripts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(iter_rows(batches), itemgetter("conv_id"))
    rows = (
        {"conv_id": conv_id} | _digest_segments(group)
        for conv_id, group in conversations
    )
    return to_record_batches(rows, _TRANSCRIPT_DIGEST, "turns_sha256")


def _digest_segments(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for segment in segments:
        counts["formatted_chars"] += len(segment["text"])
        for role, text in parse_turns(segment["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
