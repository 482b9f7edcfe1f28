"""Build a training mix from raw documents with a five-stage pipeline of `bellsift.llm` operators.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of corpus tables.
It processes the full output of the previous stage. All stages except the last preserve their input
columns, including extra columns of any name. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from bellsift.llm.corpus import read_corpus
from bellsift.llm.decontamination import drop_contaminated
from bellsift.llm.language_id import LanguageModel, drop_unidentified
from bellsift.llm.line_dedup import drop_repeated_lines
from bellsift.llm.mixing import assign_cyclic_weights, compute_document_sizes, plan_mix
from bellsift.llm.simhash import drop_near_duplicates
from bellsift.runtime.folders import Folder
from bellsift.runtime.session import build_session
from bellsift.runtime.workspace import resolve_output_dir, scratch_scope
from bellsift.storage.landed_files import compute_files_fingerprint


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that aren't primarily written in one of the corpus's labelled languages.

    Null texts and texts without letters are dropped. Each row is classified by its text, regardless of its `lang`.
    Long texts are not truncated. Empty input produces empty output.
    """
    return drop_unidentified(docs, LanguageModel.fit(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen lines and runs of lines, and drop any documents left empty as a result.

    Null and empty texts, rows with a null ID and duplicate rows pass through unchanged.
    Long texts are not truncated. Empty input produces empty output.
    """
    return drop_repeated_lines(docs, min_lines=3)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster: the document with the smallest ID, even if its row is duplicated.

    Null and empty texts form one cluster. Rows with a null ID pass through unchanged.
    Long texts are not truncated. Empty input produces empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept. Rows are filtered by text alone, even if their ID is null or duplicated.
    Long texts are not truncated. Empty input produces empty output.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training stream, with up to three rows per document, each with a `position` and `epoch`.

    Source weights cycle through 1, 2, 3, with the null source last. Documents without words are excluded, and
    duplicate rows count as one document. Long texts are included in full or skipped. Empty input produces
    empty output. Existing `position` and `epoch` columns are overwritten.
    """
    sizes = compute_document_sizes(docs)
    return plan_mix(sizes, assign_cyclic_weights(sizes, (1, 2, 3)), epochs=3).documents(
        docs
    )


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each to Parquet, and return the final output.

    A rerun with the same `output_dir` resumes after the last stage completed for the same input files.
    If the file names or total size have changed, all stages rerun and write new tables alongside the old ones.
    """
    output = Folder(spark, resolve_output_dir(spark, output_dir, "corpus"))
    docs = read_corpus(spark, sf_dir)
    done_marker = f"_DONE-{compute_files_fingerprint(docs)}-{compute_files_fingerprint(read_corpus(spark, sf_dir, 'benchmark'))}"
    for name, stage in STAGES:
        attempt = 1
        while output.has(f"{name}-{attempt}") and not output.has(
            f"{name}-{attempt}/{done_marker}"
        ):
            attempt += 1
        table = f"{name}-{attempt}"
        if not output.has(table):
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{output.path}/{table}")
            output.mark(f"{table}/{done_marker}")
        docs = spark.read.parquet(f"{output.path}/{table}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "input_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="the folder that gets a table for each stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.input_dir, arguments.output_dir)
