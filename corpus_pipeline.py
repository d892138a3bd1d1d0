"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables and ``docs`` is the full output of the previous stage. Every stage except the last preserves its input columns,
regardless of their names. Empty input produces empty output at every stage.

Usage: ``spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR`` writes the ``encoded_documents`` table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.decontamination import split_question_answer, remove_contaminated
from creditloom.llm.documents import has_words, deduplicate_by_id
from creditloom.llm.jaccard_join import find_near_duplicates_in_versions
from creditloom.llm.line_dedup import get_original_texts, without_repeated_runs
from creditloom.llm.quality_classifier import remove_low_quality
from creditloom.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from creditloom.llm.sentence_pieces import with_piece_ids
from creditloom.llm.shuffles import materialize
from creditloom.session import create_session
from creditloom.sources.tables import read_table, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank documents and those the co-trained classifier flags as low quality or toxic.

    Rows are classified independently, so duplicate rows and null ids get no special handling.
    """
    return remove_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line, recompute ``n_chars``, and drop documents with no words left.

    This stage also drops rows with a null id and deduplicates rows by id.
    """
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    deduplicated_df = without_repeated_runs(packed_df, close_gaps=True)
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = (
        updated_columns.get(name, F.col("row")[name]).alias(name)
        for name in docs.columns
    )
    return deduplicated_df.filter(has_words()).select(*columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near duplicates. Blank texts never match.

    Line deduplication reduces a near duplicate to the lines that differ from its original, so the raw texts in the
    ``documents`` table are compared as well. A later document is dropped if it is a duplicate in either version.
    """
    docs = deduplicate_by_id(docs)
    raw_docs = read_table(spark, sf_dir, "documents")
    duplicates_df = find_near_duplicates_in_versions(
        [docs, get_original_texts(docs, raw_docs)]
    )
    return docs.join(duplicates_df.hint("shuffle_hash"), "doc_id", "left_anti")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Blank texts never match."""
    return remove_contaminated(
        docs, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``piece_ids`` and whether decoding is lossless. A null text has no token ids."""
    return with_piece_ids(docs, resolve_tokenizer_path(PIECE_MODEL)).select(
        "doc_id", "piece_ids", "is_lossless"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="folder to write to")
    folders = parser.parse_args()
    write_table(
        run(create_session("corpus pipeline"), folders.input_dir),
        folders.output_dir,
        "encoded_documents",
    )
