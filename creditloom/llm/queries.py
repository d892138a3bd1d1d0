"""Queries that run each corpus operator with production settings on a full ``documents`` or ``conversations`` table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.decontamination import split_question_answer, with_contamination
from creditloom.llm.jaccard_join import similarity_classes
from creditloom.llm.line_dedup import without_repeated_runs
from creditloom.llm.pii import SpanModel, train_span_model, with_pii_spans
from creditloom.llm.pii_candidates import PII_TYPES, STRUCTURED_PII_TYPES
from creditloom.llm.pii_examples import generate_synthetic_examples
from creditloom.llm.prefix_trie import (
    PrefixTrie,
    build_prefix_trie,
    with_terminal_digests,
)
from creditloom.llm.quality_classifier import train_and_score_quality
from creditloom.llm.quality_rules import judge_by_rules
from creditloom.llm.sentence_pieces import with_piece_ids
from creditloom.llm.spelling_variants import group_spelling_variants, explode_words
from creditloom.llm.substring_dedup import without_repeated_passages
from creditloom.llm.token_counts import with_token_counts
from creditloom.llm.token_files import read_token_files, write_token_files
from creditloom.llm.toxicity import score_corpus
from creditloom.sources.tables import read_table
from creditloom.workspace import resolve_output_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 512
MIN_WORDS = 50
TOXICITY_THRESHOLD = 0.7


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def personal_data(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Per document: the certain spans of personal data, counted by kind and as a digest, and all spans.

    Without the folder of a saved model, one is trained on made-up sentences.
    """
    model = (
        SpanModel.load(spark, model_dir)
        if model_dir
        else train_span_model(generate_synthetic_examples(spark))
    )
    pii_df = with_pii_spans(read_table(spark, input_dir, "documents"), model)
    certain_spans = F.filter("spans", lambda span: span["is_certain"])

    def count_spans(pii_type: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    def format_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            label = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "label"
            )
            return F.struct(
                span["start"],
                F.array_position(F.lit(list(PII_TYPES)), span["kind"]),
                span["end"],
                label,
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct))["label"], ","
        )

    digest = F.sha2(format_spans(certain_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, STRUCTURED_PII_TYPES),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def sentence_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, their count, and whether they round-trip to the original text."""
    encoded_df = with_piece_ids(
        read_table(spark, input_dir, "documents"),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    return encoded_df.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "is_lossless",
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train on ``labels`` and return each document's quality and toxicity probabilities and whether to keep it."""
    return train_and_score_quality(
        *(read_table(spark, input_dir, name) for name in ("documents", "labels"))
    )


def quality_votes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and rule-based decision. Very short or mostly repeated texts always fail."""
    evaluated_df = judge_by_rules(read_table(spark, input_dir, "documents"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    decision_cols = [
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
    ]
    return evaluated_df.select("doc_id", *metric_cols, *decision_cols, "p_good")


def token_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, token count and checksum."""
    output_path = resolve_output_folder(spark, output_dir, "token-files")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, input_dir, "documents"),
        output_path,
        tokenizer_path,
        EOS_TOKEN_ID,
        by_word=True,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text with previously seen lines removed, and the number of lines removed."""
    deduped_df = without_repeated_runs(
        read_table(spark, input_dir, "documents").select("doc_id", "text"),
        close_gaps=True,
    )
    return deduped_df.select(
        "doc_id", "text", F.size("deleted_lines").cast("long").alias("n_deleted_lines")
    )


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_table(spark, input_dir, "documents")
    counts_df = with_token_counts(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def deduplicated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word windows, and hash the remaining words joined by spaces."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    deduped_df = without_repeated_passages(docs, keep_layout=False)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents contaminated by ``benchmark`` items, with the number of leaks and the evidence for each."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    contamination_df = with_contamination(
        docs, split_question_answer(read_table(spark, input_dir, "benchmark"))
    )
    n_leaks = F.size("leaks").cast("long")
    return contamination_df.select(
        "doc_id", (n_leaks > 0).alias("contaminated"), n_leaks.alias("n_leaks"), "leaks"
    )


def near_copy_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity 0.8 on 5-word shingles."""
    return similarity_classes(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )


def spelling_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the one-edit neighbour count and likely canonical form of each repeated word of at least seven letters."""
    return group_spelling_variants(
        explode_words(read_table(spark, input_dir, "documents"))
    )


def conversation_prefixes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a prefix trie of the conversations and summarise it with :func:`build_trie_report`."""
    return build_trie_report(
        build_prefix_trie(read_table(spark, input_dir, "conversations"))
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each prefix's conversation, child and leaf counts, tokens saved, and a digest of the conversations ending there."""
    count_cols = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    return with_terminal_digests(trie).select(
        "conv_id", "depth", "parent_conv_id", *count_cols, "ends_sha256"
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label. A third of ``labels`` is held out for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs, labels = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    _, scored_df = score_corpus(docs, labels.filter(~is_held_out))
    predicted = (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )
