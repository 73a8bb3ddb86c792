"""Helpers for building small test corpora. All texts, languages and addresses are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
BENCHMARK_ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "pages": PAGE_SCHEMA,
    "benchmark": BENCHMARK_ITEM_SCHEMA,
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\v\f",
        "\n\n",
        "one",
        "ONE",
        "two Words",
        "1234 5678",
        "\0",
        "😀 😀",
    ),
    "no\u00a0break\u2003space\u0085next\u001cfile ÉÈ éè",
    "line\r\nline\r\n \n \nline\nline",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "digest",
    "row",
    "id",
    "matches",
    "word",
    "size",
    "path",
    "leader_id",
]

_SYLLABLES = {
    "aa": "ka lo mi nu pe ta shi ro ve zu ga bi".split(),
    "bb": "sch ung ei ör ach tz gen üb eit pf lich ver".split(),
    "cc": "да не ст ов пр ый ка ли ме жу чи то".split(),
}
LANGUAGES = sorted(_SYLLABLES)


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random text in which about a third of the words are common one-syllable words."""
    syllable_counts = rng.choices([1, 3, 4], k=num_words)
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=count)) for count in syllable_counts
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(rng: random.Random, text: str, num_words: int) -> str:
    """Replace `num_words` randomly chosen words in the text with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_words):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def table(rows: Iterable[tuple], layout: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(layout.names, row)) for row in rows], layout)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], layout: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    arrow_table = table(rows, layout)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table).repartition(3)


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(table(tables.get(name, []), schema), folder / f"{name}.parquet")
    return str(folder)
