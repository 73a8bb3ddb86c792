"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

    spark-submit corpus_pipeline.py CORPUS OUTPUT

Each stage takes the SparkSession, the previous stage's output, and the corpus directory.
All stages except the last return a subset of the input rows and preserve every input column.
Every stage returns an empty DataFrame for empty input.
"""

import argparse
import posixpath

from pyspark.sql import DataFrame, SparkSession

from retailflow.llm import decontamination, language_id, near_duplicates, quality
from retailflow.llm.frames import read_table
from retailflow.llm.queries import encode_documents
from retailflow.session import build_session
from retailflow.sources import files
from retailflow.sources.scratch import ManagedFolder, output_folder, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no dominant language.

    Language profiles are fitted on rows with a `lang` label. If there are none, every text with a
    letter is kept. Filtering depends only on the text, so duplicate rows get the same result.
    """
    return language_id.filter_by_language(docs, language_id.fit_languages(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, very short, repetitive, or matches no corpus language."""
    return quality.filter_by_quality(docs, quality.fit_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Texts with no words are kept."""
    return near_duplicates.drop_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the `benchmark` table. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, with digests of the ids and the decoded text.

    Null text is treated as an empty string.
    """
    return encode_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the `documents` table, each reading the previous stage's Parquet output.

    Output goes to scratch space, or persists in `output_dir` with one directory per stage attempt.
    A rerun skips the stages already completed there, so each corpus needs its own `output_dir`.
    A stage's intermediate tables are cleaned up as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_root = output_folder(spark, output_dir)
    for name, stage in STAGES:
        if completion_markers := files.matching(
            spark, output_root, f"{name}-*/_finished"
        ):
            stage_dir = f"{output_root}/{posixpath.dirname(completion_markers[0])}"
        else:
            stage_dir = ManagedFolder(spark, output_root, name).path
            with scratch_scope():
                stage(spark, docs, sf_dir).write.mode("append").parquet(stage_dir)
            files.write_text_file(spark, f"{stage_dir}/_finished")
        docs = spark.read.parquet(files.escape_glob(stage_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for each stage's result; a rerun resumes there"
    )
    args = parser.parse_args()
    encoded = run(build_session("corpus-pipeline"), args.corpus, args.output)
    encoded.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
