"""Score texts with a neural language model trained on the corpus itself.

Texts are ASCII-lowercased, split on whitespace and terminated with an end-of-text token. The
vocabulary is unbounded, so the model is class-factored (Goodman, 2001): a log-bilinear network
predicts the next token's class, or symbol, and corpus counts distribute that symbol's probability
over its tokens. Each frequent token has a dedicated symbol. All other tokens, including unseen
ones, are hashed to a symbol by their spelling.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.adam import Adam
from retailflow.llm.batches import (
    flatten_bytes,
    positions_in_runs,
    sliced_udf,
    iter_slices,
)
from retailflow.llm.frames import text_or_empty
from retailflow.llm.log_bilinear import LogBilinear, Normaliser
from retailflow.sources.scratch import materialize

# End-of-text token. Words never contain whitespace, so it cannot collide with one.
END = "\n"

_LONGEST_LOCAL_TOKEN = 64
_PARTIAL_SCORES = "n_tokens long, n_known long, log_counts double, log_rest double, others array<string>"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Each task trains on its whole partition, and weights are averaged across tasks after each epoch.
    A task with little data makes extra passes until it reaches `min_steps` steps. Counts for the
    `local_tokens` most frequent tokens are sent to every task; the rest are looked up with a join.
    """

    word_symbols: int = 192
    spelling_symbols: int = 320
    dimensions: int = 16
    epochs: int = 1
    batch_tokens: int = 32_768
    min_steps: int = 60
    learning_rate: float = 0.05
    local_tokens: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class Tokens:
    """The token sequence of a batch of texts, dictionary-encoded as `indices` into `distinct`."""

    distinct: pa.Array
    indices: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
        words = word_lists.flatten()
        non_empty = pc.not_equal(words, "")
        text_indices = word_lists.value_parent_indices().filter(non_empty).to_numpy()
        lengths = np.bincount(text_indices, minlength=len(texts))
        encoded = words.filter(non_empty).dictionary_encode()
        indices = np.insert(
            encoded.indices.to_numpy(), np.cumsum(lengths), len(encoded.dictionary)
        )
        return cls(
            pa.concat_arrays([encoded.dictionary, pa.array([END])]),
            indices,
            lengths + 1,
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.per_text) - self.per_text)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens and their counts, sorted by descending count."""

    tokens: pa.Array
    counts: np.ndarray
    word_symbols: int
    spelling_symbols: int

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        ranks = (
            pc.index_in(tokens, self.tokens[: self.word_symbols])
            .fill_null(-1)
            .to_numpy()
        )
        spelling_ids = _hash_token_spellings(tokens, self.spelling_symbols)
        return np.where(ranks < 0, spelling_ids, self.spelling_symbols + ranks).astype(
            np.int16
        )

    def examples(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's two-symbol context, left-padded with `END`, and its target symbol."""
        symbols = self.symbols(tokens.distinct)
        targets = symbols.take(tokens.indices)
        positions = positions_in_runs(tokens.per_text)
        contexts = [
            np.where(positions < n, symbols[-1], np.roll(targets, n)) for n in (1, 2)
        ]
        return np.stack(contexts), targets


@dataclass(frozen=True)
class CorpusModel:
    """A trained model. `counts` has one row per distinct `token` in the training corpus."""

    counts: DataFrame
    total_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    network: LogBilinear
    # Sum of add-one smoothed token counts per symbol, with one unseen token per spelling bucket.
    symbol_mass: np.ndarray


def fit_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> CorpusModel:
    """Count the tokens in the `text` column and train the network on all of them.

    Null text is treated as empty, and duplicate rows count once per occurrence. Empty input gives
    a model that treats every token as unseen. Counts are exact, but the weights depend slightly on
    how the input is partitioned.
    """
    texts = documents.select(text_or_empty("text").alias("text"))
    count_tokens = partial(_count_tokens, spelling_symbols=config.spelling_symbols)
    counts = texts.mapInArrow(count_tokens, "token string, spelling int, count long")
    counts = counts.groupBy("token", "spelling").agg(F.sum("count").alias("count"))
    counts = materialize(counts, "token-counts")

    spelling_stats = np.zeros((2, config.spelling_symbols), np.int64)
    for row in counts.groupBy("spelling").agg(F.sum("count"), F.count("*")).collect():
        spelling_stats[:, row.spelling] = row[1:]
    n_tokens, n_distinct = spelling_stats.sum(axis=1).tolist()
    lexicon = _build_lexicon(counts, config)
    mass = _symbol_mass(lexicon, spelling_stats.sum(axis=0) + 1)

    rng = np.random.default_rng(config.seed)
    network = LogBilinear(mass / mass.sum(), config.dimensions, rng)
    for epoch in range(config.epochs if n_tokens else 0):
        trainer = _Trainer(network, lexicon, config, n_tokens, epoch)
        task_weights = texts.mapInArrow(
            trainer.train, "place long, weight double, tokens long"
        )
        weighted_mean = (
            F.sum(F.col("weight") * F.col("tokens")) / F.sum("tokens")
        ).alias("weight")
        avg_weights = (
            task_weights.groupBy("place").agg(weighted_mean).toArrow().sort_by("place")
        )
        network.set_flat_weights(avg_weights["weight"].to_numpy())
    return CorpusModel(
        counts.drop("spelling"), n_tokens, n_distinct, lexicon, network, mass
    )


def score_documents(documents: DataFrame, model: CorpusModel) -> DataFrame:
    """Return each row's `doc_id` and the log10 probability of its full `text`.

    `score` comes from the model and `base_score` from an add-one smoothed unigram baseline.
    `n_tokens` includes the end-of-text token, the only token in a null or empty text. `n_known`
    counts the tokens seen in training. Rows with null or duplicate ids are scored independently.
    """
    scorer = _Scorer(
        model.lexicon, Normaliser(model.network), np.log10(model.symbol_mass)
    )
    score_col = sliced_udf(scorer.score, _PARTIAL_SCORES)(text_or_empty("text")).alias(
        "partly"
    )
    scores = documents.select("doc_id", score_col).select("doc_id", "partly.*")
    scores = materialize(
        scores.withColumn("row", F.monotonically_increasing_id()), "partial-scores"
    )

    # Lexicon tokens are already scored. AQE handles join skew from long or unseen hot tokens.
    matched = scores.select("row", F.explode("others").alias("token")).join(
        model.counts, "token"
    )
    extra_counts = matched.groupBy("row").agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("more_counts"),
    )
    log_counts = F.col("log_counts") + F.coalesce("more_counts", F.lit(0.0))
    log_total = math.log10(model.total_tokens + model.distinct_tokens + 1)
    return scores.join(extra_counts, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_rest")).alias("score"),
    )


def _hash_token_spellings(tokens: pa.Array, n_buckets: int) -> np.ndarray:
    """Hash tokens into buckets by their first two bytes and trailing punctuation."""
    data, offsets = flatten_bytes(tokens)
    first, last = offsets[:-1], offsets[1:] - 1
    trailing_punct = data[last] * np.isin(data[last], list(punctuation.encode()))
    features = np.stack(
        [data[first], data[np.minimum(first + 1, last)], trailing_punct], axis=1
    )
    hashes = (
        features.astype(np.int64) @ [1 << 16, 1 << 8, 1] * 2_654_435_761 % (1 << 32)
    )
    return (hashes * n_buckets >> 32).astype(np.int32)


def _tokenise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Tokens]:
    for batch in batches:
        yield from map(Tokens.of, iter_slices(batch["text"]))


def _count_tokens(
    batches: Iterable[pa.RecordBatch], spelling_symbols: int
) -> Iterator[pa.RecordBatch]:
    for tokens in _tokenise_batches(batches):
        spelling_ids = _hash_token_spellings(tokens.distinct, spelling_symbols)
        columns = [tokens.distinct, spelling_ids, np.bincount(tokens.indices)]
        yield pa.record_batch(columns, names=["token", "spelling", "count"])


def _build_lexicon(counts: DataFrame, config: TrainingConfig) -> Lexicon:
    """Collect up to `local_tokens` top tokens by count, keeping or dropping ties as a group."""
    eligible = counts.filter(F.octet_length("token") <= _LONGEST_LOCAL_TOKEN).select(
        "token", "count"
    )
    # A corpus of N tokens has fewer than sqrt(2N) distinct counts, and only the highest are needed.
    histogram = eligible.groupBy("count").agg(F.count("*").alias("tokens"))
    histogram = histogram.orderBy(F.desc("count")).limit(config.local_tokens).toArrow()
    cutoffs = histogram["count"].to_numpy()[
        np.cumsum(histogram["tokens"]) <= config.local_tokens
    ]
    frequent = eligible.filter(
        F.col("count") >= int(cutoffs[-1]) if len(cutoffs) else F.lit(False)
    )
    table = frequent.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    return Lexicon(
        table["token"].combine_chunks().cast(pa.string()),
        table["count"].to_numpy(),
        min(config.word_symbols, len(table)),
        config.spelling_symbols,
    )


def _symbol_mass(lexicon: Lexicon, spelling_mass: np.ndarray) -> np.ndarray:
    """Return the mass per symbol, removing tokens with dedicated symbols from spelling buckets."""
    word_mass = lexicon.counts[: lexicon.word_symbols] + 1
    buckets = _hash_token_spellings(
        lexicon.tokens[: lexicon.word_symbols], lexicon.spelling_symbols
    )
    return np.concatenate(
        [spelling_mass - np.bincount(buckets, word_mass, len(spelling_mass)), word_mass]
    )


@dataclass(frozen=True)
class _Trainer:
    network: LogBilinear
    lexicon: Lexicon
    training: TrainingConfig
    total_tokens: int
    epoch: int

    def train(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train this task's copy of the network and yield its weights."""
        seed = [self.training.seed, self.epoch, TaskContext.get().partitionId()]
        rng = np.random.default_rng(seed)
        optimiser = Adam(self.network.weights)
        n_tokens = 0
        largest_batch = None
        for tokens in _tokenise_batches(batches):
            self._pass_over(tokens, optimiser, rng)
            n_tokens += len(tokens.indices)
            if largest_batch is None or len(tokens.indices) > len(
                largest_batch.indices
            ):
                largest_batch = tokens
        if largest_batch is None:
            return
        while optimiser.steps < self.training.min_steps:
            self._pass_over(largest_batch, optimiser, rng)
        weights = self.network.flat_weights().astype(float)
        columns = [np.arange(len(weights)), weights, np.full(len(weights), n_tokens)]
        yield pa.record_batch(columns, names=["place", "weight", "tokens"])

    def _pass_over(
        self, tokens: Tokens, optimiser: Adam, rng: np.random.Generator
    ) -> None:
        contexts, targets = self.lexicon.examples(tokens)
        # L2 regularisation (a Gaussian prior on the weights), which weakens as the corpus grows.
        penalty = 20 / self.total_tokens
        n_steps = -(-len(targets) // self.training.batch_tokens)
        for batch in np.array_split(rng.permutation(len(targets)), n_steps):
            noise = self.network.draw_noise(len(batch), rng)
            gradients = self.network.gradients(
                contexts[:, batch], targets[batch], noise, penalty
            )
            lr_decay = math.sqrt(1 + optimiser.steps / 20)
            optimiser.step(gradients, self.training.learning_rate / lr_decay)


@dataclass(frozen=True)
class _Scorer:
    lexicon: Lexicon
    network: Normaliser
    log_symbol_mass: np.ndarray

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Compute partial scores per text, omitting counts for out-of-lexicon tokens (`others`)."""
        tokens = Tokens.of(texts)
        contexts, targets = self.lexicon.examples(tokens)
        symbol_log_probs = self.network.log_probabilities(contexts, targets) / math.log(
            10
        )
        ranks = pc.index_in(tokens.distinct, self.lexicon.tokens)
        counts = pa.array(self.lexicon.counts).take(ranks).fill_null(0).to_numpy()
        in_lexicon = (counts > 0).take(tokens.indices)
        n_known = tokens.sum_per_text(in_lexicon)
        offsets = np.concatenate([[0], np.cumsum(tokens.per_text - n_known)]).astype(
            np.int32
        )
        unmatched_tokens = tokens.distinct.take(tokens.indices[~in_lexicon])
        columns = {
            "n_tokens": tokens.per_text,
            "n_known": n_known,
            "log_counts": tokens.sum_per_text(
                np.log10(counts + 1).take(tokens.indices)
            ),
            "log_rest": tokens.sum_per_text(
                symbol_log_probs - self.log_symbol_mass.take(targets)
            ),
            "others": pa.ListArray.from_arrays(offsets, unmatched_tokens),
        }
        return pa.record_batch(columns).to_struct_array()
