"""Train and apply a byte-level convolutional network for language identification."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.columns import ColumnOrName
from retailflow.llm.adam import Adam
from retailflow.llm.batches import (
    flatten_bytes,
    positions_in_runs,
    find_runs,
    sliced_udf,
)
from retailflow.llm.byte_network import ByteNetwork, extract_windows
from retailflow.llm.frames import broadcast_if_small, text_or_empty
from retailflow.operators.dedupe import top_per_key
from retailflow.sources.scratch import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER = r"\p{L}"
_OVERSAMPLING_FACTOR = 3
_WINDOWS_PER_STEP = 96
_WINDOWS_PER_BATCH = 4096


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. `languages` is empty without training data."""

    languages: list[str]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = flatten_bytes(texts)
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES) * bool(self.languages)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        text_starts = offsets[text_indices]
        ends = offsets[text_indices + 1]
        starts = text_starts + positions_in_runs(window_counts) * WINDOW_BYTES
        # The last window shifts back to reach full length, but is weighted only by its new bytes.
        weights = np.minimum(ends - starts, WINDOW_BYTES) / (ends - text_starts)
        starts = np.maximum(np.minimum(starts, ends - WINDOW_BYTES), text_starts)

        mean_probs = np.zeros((len(texts), 1 + len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = extract_windows(data, starts[batch], ends[batch], WINDOW_BYTES)
            weighted_probs = self.network.probabilities(windows) * weights[batch, None]
            np.add.at(mean_probs[:, 1:], text_indices[batch], weighted_probs)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            mean_probs.argmax(axis=1)
        )
        scores = pa.array(mean_probs.max(axis=1).clip(0, 1).round(6))
        return pa.StructArray.from_arrays([predictions, scores], ["lang", "score"])


def fit_languages(
    labelled_df: DataFrame,
    sample_size: int = 20_000,
    excerpt_chars: int = 512,
    steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on up to `sample_size` (`text`, `lang`) rows, with equal quotas per language.

    Each sampled text contributes one excerpt of `excerpt_chars` from a random offset. Rows with no
    language or no letters are ignored, and duplicate texts count once. The model is independent of
    row order.
    """
    sample = _sample_excerpts(labelled_df, sample_size, excerpt_chars, seed)
    labels = sample["lang"].to_numpy()
    class_starts, class_counts = find_runs(labels)
    rng = np.random.default_rng(seed)
    network = ByteNetwork(
        len(class_starts), rng, filters_per_width=max(16, min(len(class_starts), 128))
    )
    data, offsets = flatten_bytes(sample["excerpt"].combine_chunks())
    optimiser = Adam(network.weights)
    for step in range(steps if len(class_starts) > 1 else 0):
        classes = rng.integers(len(class_starts), size=_WINDOWS_PER_STEP)
        rows = class_starts[classes] + rng.integers(class_counts[classes])
        text_starts = offsets[rows]
        ends = offsets[rows + 1]
        starts = rng.integers(
            text_starts, np.maximum(ends - WINDOW_BYTES, text_starts), endpoint=True
        )
        # Truncate about a quarter of the windows so the network also learns short texts.
        ends = np.minimum(ends, starts + rng.integers(8, 4 * WINDOW_BYTES, len(rows)))
        windows = extract_windows(data, starts, ends, WINDOW_BYTES)
        optimiser.step(network.gradients(windows, classes), 0.02 * (1 - step / steps))
    return LanguageModel(labels[class_starts].tolist(), network)


def identify_language(text: ColumnOrName, model: LanguageModel) -> Column:
    """Return a struct with the most likely `lang` of the whole text and its `score` from 0 to 1.

    The score is that language's mean probability over all windows, so a text that is half in one
    language scores about 0.5. The result is `und` with score 0 if the text is null or has no
    letters, or if the model has no languages. Ties are broken alphabetically.
    """
    clean_text = text_or_empty(text)
    model_input = F.when(clean_text.rlike(_LETTER), clean_text).otherwise("")
    return sliced_udf(model.predict, "lang string, score double")(model_input)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose `text` is in one of `languages` with at least `min_score`.

    `languages` defaults to all of the model's languages. If it is omitted and the model has none,
    every text that contains a letter is kept.
    """
    if not model.languages and languages is None:
        return documents.filter(text_or_empty("text").rlike(_LETTER))
    prediction = identify_language("text", model)
    is_allowed = prediction["lang"].isin(
        *(model.languages if languages is None else languages)
    )
    return documents.filter(is_allowed & (prediction["score"] >= min_score))


def _sample_excerpts(
    labelled_df: DataFrame, sample_size: int, excerpt_chars: int, seed: int
) -> pa.Table:
    """Sample up to `sample_size` (`lang`, `excerpt`) rows, sorted by language."""
    texts = labelled_df.select(
        F.col("lang").cast("string"), text_or_empty("text").alias("text")
    )
    texts = texts.filter(F.col("lang").isNotNull())
    lang_counts = materialize(
        texts.groupBy(F.xxhash64("lang").alias("key")).count(), "language-sizes"
    )
    n_languages = lang_counts.count()
    # For rank limits up to 1,000, Spark keeps only each map task's top rows before the shuffle.
    n_buckets = -(-sample_size // (1000 * max(n_languages, 1)))
    bucket_quota = max(sample_size // (max(n_languages, 1) * n_buckets), 1)
    text_hash = F.xxhash64("text", F.lit(seed))
    start = (
        F.pmod(text_hash, F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1)))
        + 1
    )
    # Only the lowest hashes are sampled, so prefilter to a few times the quota before the shuffle.
    with_counts = texts.join(
        broadcast_if_small(lang_counts, n_languages, 32),
        F.xxhash64("lang") == F.col("key"),
    )
    is_candidate = (text_hash / 2.0**64 + 0.5) * F.col(
        "count"
    ) <= _OVERSAMPLING_FACTOR * max(bucket_quota * n_buckets, 1000)
    excerpts = with_counts.filter(is_candidate & F.col("text").rlike(_LETTER)).select(
        "lang",
        F.pmod(text_hash, F.lit(n_buckets)).alias("lot"),
        text_hash.alias("draw"),
        F.substring("text", start.cast("int"), F.lit(excerpt_chars)).alias("excerpt"),
    )
    top_excerpts = (
        top_per_key(excerpts, ["lang", "lot"], ["draw"], bucket_quota)
        .drop("place")
        .distinct()
    )
    sample = top_excerpts.orderBy("draw", "lang").limit(sample_size).toArrow()
    return sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
