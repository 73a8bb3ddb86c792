"""Join, Bloom filter and union helpers for DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only the most frequent keys are salted, which bounds the broadcast size. Any key beyond this limit
# has less than 1 / HOT_KEYS of the rows and is joined without salting.
HOT_KEYS = 10_000
ROWS_PER_SALT = 50_000
MAX_SALTS = 4_096

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size. With two
# million keys, the false positive rate is under 1%.
SIEVE_WORDS = 1 << 19
_BITS_PER_KEY = 4


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    counted_in: str | None = None,
) -> DataFrame:
    """Join `rows` to a lookup with few rows per key, salting hot keys to spread them across tasks.

    Equivalent to `rows.join(lookup, key, how)` for inner, left, semi and anti joins. Adaptive query
    execution (AQE) cannot split a skewed join whose other side comes directly from an aggregation
    on the join key, as most lookups do. Instead, hot keys are counted first, their rows are salted
    by hashing `spread_by`, and only their lookup rows are replicated for each salt. If a lookup
    column already holds each key's row count, pass its name as `counted_in` to skip the count.
    Skew from rows with identical `spread_by` values is left to AQE, which can split this join.
    """
    key_hash = F.xxhash64(key).alias("_hot")
    if counted_in:
        hot_lookup = lookup.filter(F.col(counted_in) > rows_per_salt)
        counts = hot_lookup.groupBy(key_hash).agg(F.max(counted_in).alias("count"))
    else:
        counts = rows.groupBy(key_hash).count().filter(F.col("count") > rows_per_salt)
    required_salts = F.least(
        F.ceil(F.col("count") / rows_per_salt), F.lit(MAX_SALTS)
    ).cast("int")
    top_counts = counts.orderBy(F.desc("count"), "_hot").limit(HOT_KEYS)
    hot_keys = F.broadcast(top_counts.select("_hot", required_salts.alias("_salts")))

    def add_salt(df: DataFrame, salt) -> DataFrame:
        joined = df.join(hot_keys, F.xxhash64(key) == F.col("_hot"), "left")
        return joined.withColumn("_salt", salt).drop("_hot", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*spread_by), num_salts).cast("int"))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    rows: DataFrame, key: str, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against a set of `key_hashes`.

    `rows` is not shuffled, and a later exact join or ranking needs to shuffle only the possible
    matches. The hashes are broadcast as a Bloom filter of bounded size, so more hashes only raise
    the false positive rate. Each output re-evaluates `rows`, which must be deterministic.
    """
    word_index, mask = _bloom_word_and_mask(F.col("_hash"))
    bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_word_and_mask(F.xxhash64(key))
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    candidates = joined.filter(might_match)
    unmatched = joined.filter(~might_match)
    return candidates.drop(*bloom_filter.columns), unmatched.drop(*bloom_filter.columns)


def key_hashes(rows: DataFrame, key: str) -> DataFrame:
    """Hash each row's key to a 64-bit `_hash` for `split_by_bloom_filter`. Key types must match."""
    return rows.select(F.xxhash64(key).alias("_hash"))


def anti_join_history(
    rows: DataFrame, history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in a much larger `history`.

    A plain anti join shuffles the entire history. Semi-joining it to the incoming keys first lets
    Spark broadcast those keys and just scan the history. If they are too large to broadcast,
    history keys are deduplicated map-side before the shuffle.
    """
    existing_keys = (
        history.select(*key).distinct().join(rows.select(*key), list(key), "semi")
    )
    return rows.join(existing_keys, list(key), "anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, tagging each row with its source name in a leading `label_col` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    )
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % SIEVE_WORDS
    return word_index, reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
