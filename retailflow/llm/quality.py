"""Filter out text whose distribution is far from typical text in every language of the corpus.

Each document's character-class and common-word histograms are compared with each language's
reference profile by Jensen-Shannon distance. All metrics are row-level Spark SQL expressions, so
scoring needs neither a shuffle nor Python on the executors.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.columns import ColumnOrName, as_column
from retailflow.llm.frames import text_or_empty
from retailflow.operators.dedupe import top_per_key
from retailflow.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_BREAK = r"[\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_ORDINARY_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Uppercase letters, digits and prose punctuation. Ordinary letters, whitespace and all other
# characters form three more classes.
_MARKED_CLASSES = (r"[\p{Lu}\p{Lt}]", r"\p{N}", r"[.,;:?'\"()\p{Pd}\p{Pi}\p{Pf}。、，]")
_CLASS_COUNT = len(_MARKED_CLASSES) + 3
# Characters of a class occur in runs (e.g. numbers), which reduces the effective sample size.
_CHARS_PER_SAMPLE = 8
_REPEAT_WINDOW = 5
# Common words are short, so longer words do not need individual counts.
_LONGEST_COMMON_WORD = 6
_UNLABELLED = "und"
_REFERENCES_TYPE = (
    "array<struct<lang string, classes array<double>, words map<string, double>>>"
)


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of character classes and common words in a language's typical text."""

    lang: str
    classes: list[float]
    words: dict[str, float]


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distance thresholds apply only to texts of a minimum length."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.16
    min_chars_for_classes: int = 300
    max_word_distance: float = 0.26
    min_words_for_histogram: int = 50


def fit_profiles(
    documents: DataFrame, num_common_words: int = 24, min_documents: int = 10
) -> list[LanguageProfile]:
    """Fit a reference profile for each `lang` from the `text` of its documents.

    Class frequencies are medians across documents, so they are robust to outliers. A null `lang`
    is treated as its own language. Languages with fewer than `min_documents` non-empty texts get
    no profile; see `assess_quality` for how their documents are handled.
    """
    texts = documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(_UNLABELLED)).alias("lang"),
        text_or_empty("text").alias("text"),
    )
    classes = _median_class_shares(texts, min_documents)
    words = _common_words(texts.filter(F.col("lang").isin(*classes)), num_common_words)
    return [
        LanguageProfile(lang, classes[lang], words.get(lang, {}))
        for lang in sorted(classes)
    ]


def assess_quality(
    text: ColumnOrName,
    lang: ColumnOrName,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> Column:
    """Return a struct of quality metrics for the full text, with a `kept` flag.

    `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and `#*$%&|<>`.
    `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    `n_repeat_words`: number of words inside any five-word window that occurs more than once.
    `base_failed`: whether the text has too few words or too many repeated words.
    `class_distance`, `word_distance`: distances from 0 to 1, each to the nearest profile and
    corrected for sampling bias at the text's length. They are null, and never cause a rejection,
    if the text is under the minimum length, there are no profiles, or `lang` names a language
    without a profile.

    Null text has no words and therefore fails.
    """
    languages = [profile.lang for profile in profiles]
    comparable = F.coalesce(
        as_column(lang).cast("string").isin(*languages), F.lit(True)
    )
    references = F.from_json(
        F.lit(json.dumps([asdict(p) for p in profiles])), _REFERENCES_TYPE
    )
    vocabulary = sorted({word for profile in profiles for word in profile.words})

    def build_metrics(doc: Column, words: Column, counts: Column) -> Column:
        check_classes = comparable & (
            F.length(doc) >= max(rules.min_chars_for_classes, 1)
        )
        check_words = comparable & (
            F.size(words) >= max(rules.min_words_for_histogram, 1)
        )
        class_distance = _class_distance(counts["classes"], references)
        word_distance = _word_distance(words, vocabulary, references)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            counts["word_chars"].cast("long").alias("word_chars"),
            counts["symbols"].cast("long").alias("n_symbols"),
            _count_duplicate_lines(doc).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.when(check_classes, class_distance).alias("class_distance"),
            F.when(check_words, word_distance).alias("word_distance"),
        )

    def measure(doc: Column) -> Column:
        return _let(
            _words(doc),
            lambda words: _let(
                _characters(doc), lambda counts: build_metrics(doc, words, counts)
            ),
        )

    return _let(
        _let(text_or_empty(text), measure),
        lambda metrics: _with_verdict(metrics, rules),
    )


def filter_by_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows whose `text` and `lang` pass `assess_quality`, unchanged."""
    return documents.filter(assess_quality("text", "lang", profiles, rules)["kept"])


def _with_verdict(metrics: Column, rules: QualityRules) -> Column:
    repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < rules.min_words) | repetitive
    is_class_outlier = metrics["class_distance"] > rules.max_class_distance
    is_word_outlier = metrics["word_distance"] > rules.max_word_distance
    passed = ~F.coalesce(base_failed | is_class_outlier | is_word_outlier, F.lit(False))
    return metrics.withField("base_failed", base_failed).withField("kept", passed)


def _median_class_shares(df: DataFrame, min_documents: int) -> dict[str, list[float]]:
    counts = _characters(F.col("text"))["classes"].alias("counts")
    counts_df = df.filter(F.col("text") != "").select(
        "lang", F.length("text").alias("size"), counts
    )
    # An exact median keeps one counter per distinct value; rounding caps that at 10,001.
    shares = [
        F.round(F.col("counts")[i] / F.col("size"), 4) for i in range(_CLASS_COUNT)
    ]
    medians = (
        counts_df.groupBy("lang")
        .agg(
            F.count("*").alias("documents"),
            F.array(*map(F.median, shares)).alias("shares"),
        )
        .filter((F.col("documents") >= min_documents) & (F.array_max("shares") > 0))
    )
    return {
        row.lang: [s / sum(row.shares) for s in row.shares] for row in medians.collect()
    }


def _common_words(df: DataFrame, top_n: int) -> dict[str, dict[str, float]]:
    short_word = F.when(F.length("word") <= _LONGEST_COMMON_WORD, F.col("word")).alias(
        "word"
    )
    words = df.select("lang", F.explode(_words(F.col("text"))).alias("word"))
    counts = materialize(words.groupBy("lang", short_word).count(), "word-counts")
    totals = dict(counts.groupBy("lang").sum("count").collect())
    alphabetic_words = counts.filter(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
    top_words = top_per_key(
        alphabetic_words, ["lang"], [F.desc("count"), "word"], top_n
    )
    shares = {lang: {} for lang in totals}
    for lang, word, count, _ in sorted(top_words.collect()):
        shares[lang][word] = count / totals[lang]
    return shares


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and bind it for reuse in `body`, e.g. in a loop over an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _sum(values: Column) -> Column:
    return F.aggregate(F.array_compact(values), F.lit(0.0), lambda acc, x: acc + x)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _characters(text: Column) -> Column:
    """Return a struct of character counts: `classes`, `word_chars` and `symbols`."""

    def build_counts(spaces: Column, marked: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return F.length(marked) - F.length(
                F.regexp_replace(marked, f"{pattern}+", "")
            )

        letters = F.length(text) - F.length(marked) - spaces
        whitespace = spaces + count_matches(_BREAK)
        others = F.length(marked) - count_matches(
            f"[{_BREAK}{''.join(_MARKED_CLASSES)}]"
        )
        return F.struct(
            F.array(
                letters, whitespace, *map(count_matches, _MARKED_CLASSES), others
            ).alias("classes"),
            (F.length(text) - whitespace).alias("word_chars"),
            count_matches(_SYMBOL).alias("symbols"),
        )

    # Apply the cheap ASCII pattern first so the remaining patterns scan few characters.
    marked = F.regexp_replace(
        F.regexp_replace(text, "[a-z ]+", ""), _ORDINARY_LETTERS, ""
    )
    spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    return _let(
        spaces, lambda count: _let(marked, lambda chars: build_counts(count, chars))
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return _let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _repeated_words(words: Column) -> Column:
    """Count words in repeated windows, prefiltering by hash so few need a string comparison."""

    def window(start: Column) -> list[Column]:
        return [words[start + i] for i in range(_REPEAT_WINDOW)]

    def count_covered(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW))

        return _sum(F.transform(starts, count_new_words))

    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW)
    candidates = _filter_duplicate_keys(
        starts, lambda start: F.xxhash64(*window(start))
    )
    repeated = _filter_duplicate_keys(
        candidates, lambda start: F.concat_ws(" ", *window(start))
    )
    count = F.when(
        F.size(words) > _REPEAT_WINDOW, _let(F.sort_array(repeated), count_covered)
    )
    return F.coalesce(count, F.lit(0))


def _filter_duplicate_keys(
    values: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return the array elements whose key occurs more than once, or null if there are none."""

    def filter_sorted(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(entries, i - 1)
            next_entry = F.get(entries, i + 1)
            return (entry["key"] == prev_entry["key"]) | (
                entry["key"] == next_entry["key"]
            )

        return F.filter(entries, is_duplicate)["value"]

    def find_duplicates(arr: Column, keys: Column) -> Column:
        entries = F.zip_with(
            keys, arr, lambda k, v: F.struct(k.alias("key"), v.alias("value"))
        )
        has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
        return F.when(has_duplicates, _let(F.sort_array(entries), filter_sorted))

    return _let(
        values,
        lambda arr: _let(F.transform(arr, key_func), partial(find_duplicates, arr)),
    )


def _class_distance(counts: Column, references: Column) -> Column:
    def min_distance(size: Column) -> Column:
        def distance(reference: Column) -> Column:
            bins = F.zip_with(
                counts, reference["classes"], lambda n, q: _bin_overlap(n / size, q)
            )
            return _corrected_js_distance(
                _sum(bins), F.lit(_CLASS_COUNT), size / _CHARS_PER_SAMPLE
            )

        return F.array_min(F.transform(references, distance))

    return _let(_sum(counts), min_distance)


def _word_distance(words: Column, vocabulary: list[str], references: Column) -> Column:
    """Return the nearest profile's distance, with a bin per common word and one for all others."""

    def build_histogram(sorted_words: Column) -> Column:
        def build_bins(ends: Column) -> Column:
            def build_bin(end: Column, i: Column) -> Column:
                count = end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
                return F.struct(
                    sorted_words[end].alias("word"),
                    (count / F.size(words)).alias("share"),
                )

            return F.transform(ends, build_bin)

        run_ends = F.transform(
            sorted_words,
            lambda w, i: F.when(~w.eqNullSafe(F.get(sorted_words, i + 1)), i),
        )
        return _let(F.array_compact(run_ends), build_bins)

    def distance(hist: Column, expected: Column) -> Column:
        def compare(bins: Column) -> Column:
            common = _sum(
                F.transform(
                    bins, lambda b: _bin_overlap(b["share"], expected[b["word"]])
                )
            )
            other = _bin_overlap(
                1 - _sum(bins["share"]), 1 - _sum(F.map_values(expected))
            )
            return _corrected_js_distance(
                common + other, F.size(expected) + 1, F.size(words)
            )

        return _let(
            F.filter(hist, lambda b: F.map_contains_key(expected, b["word"])), compare
        )

    sorted_words = F.sort_array(F.filter(words, lambda word: word.isin(*vocabulary)))
    return _let(
        _let(sorted_words, build_histogram),
        lambda hist: F.array_min(
            F.transform(references, lambda r: distance(hist, r["words"]))
        ),
    )


def _bin_overlap(p: Column, q: Column) -> Column:
    """Return a bin's contribution to 1 minus the divergence in bits; 0 if either side is empty."""
    overlap = (p * F.log2(1 + q / p) + q * F.log2(1 + p / q)) / 2
    return F.when((p > 0) & (q > 0), overlap).otherwise(0.0)


def _corrected_js_distance(
    overlap: Column, num_bins: Column, sample_size: Column
) -> Column:
    """Return the square root of the divergence after subtracting its expected sampling bias."""
    sampling_bias = (num_bins - 1) / (8 * math.log(2) * sample_size)
    return F.sqrt(F.greatest(1 - overlap - sampling_bias, F.lit(0.0)))
