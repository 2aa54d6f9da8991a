"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. See the operators' docstrings for how nulls, ties and
duplicate rows are handled; empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from trisketch.llm.language_id import (
    LanguageModel,
    filter_identified_documents,
    train_language_model,
)
from trisketch.llm.line_dedup import drop_repeated_lines
from trisketch.llm.queries import MULTILINGUAL_RANKS_FILE, pack_documents
from trisketch.llm.simhash import drop_near_duplicates
from trisketch.llm.substring_dedup import drop_repeated_passages
from trisketch.llm.texts import coalesce_small_partitions
from trisketch.llm.vocabularies import vocabulary_path
from trisketch.plans.scratch import scratch_folder, scratch_scope
from trisketch.sources.filesystem import exists, require_paths_absent
from trisketch.sources.tables import read_table, write_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are confidently identified as a known language and fit its model.

    The model is loaded from the ``language_model`` table in the data directory, or else trained on
    the labelled documents. If neither is available, warn and keep all documents containing a letter.
    """
    model_path = f"{sf_dir}/language_model.parquet"
    if exists(spark, model_path):
        model = LanguageModel.load(spark, model_path)
    else:
        model = train_language_model(docs, vocabulary_path(MULTILINGUAL_RANKS_FILE))
    return filter_identified_documents(coalesce_small_partitions(docs), model)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate single lines and runs of lines, keeping the first occurrence."""
    return drop_repeated_lines(docs, min_lines=1)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster, linking documents with a SimHash Hamming distance up to 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more bytes that also occur in a document with a smaller id."""
    return drop_repeated_passages(docs, min_bytes=50)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments packed into 2048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("suffix_array_dedup", dedup_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is written to the shared directory and read back, then its intermediate data
    is released. Losing an executor therefore only recomputes part of the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark, name)
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write the packed segments to Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    require_paths_absent(spark, args.output)
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
