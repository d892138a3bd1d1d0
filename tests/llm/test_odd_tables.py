"""Test all operators and stages on nulls, duplicate rows and IDs, long text, column name conflicts and empty input."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditloom.llm import queries
from creditloom.llm.decontamination import split_question_answer, with_contamination
from creditloom.llm.documents import deduplicate_by_id
from creditloom.llm.jaccard_join import similarity_classes
from creditloom.llm.line_dedup import without_repeated_runs
from creditloom.llm.pii import redact_pii, with_pii_spans
from creditloom.llm.quality_classifier import train_quality_model, with_quality_scores
from creditloom.llm.quality_rules import judge_by_rules, with_text_metrics
from creditloom.llm.sentence_pieces import with_piece_ids
from creditloom.llm.substring_dedup import without_repeated_passages
from creditloom.llm.token_counts import with_token_counts
from creditloom.llm.token_files import read_token_files, write_token_files
from creditloom.llm.toxicity import score_corpus
from creditloom.sources.tables import read_table
from tests.helpers import rows_of
from tests.llm.corpora import make_random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    *[(3, make_random_text(60, 3), "en", None, 1)] * 2,
    (4, "apple", None, "web", None),
    (4, "pear", "de", "web", 4),
    (5, make_random_text(100_000, 5, vocabulary=500), "en", "web", None),
    (None, make_random_text(60, 6), "en", "web", 9),
]
CONFLICTING_COLUMNS = (
    "row salt count start end words lines spans kept tokens node cluster unique passages leaks deleted_lines "
    "piece_ids n_tokens n_words p_quality quality page group_total rank"
).split()
EVERY_ROW = [1, 2, 3, 3, 4, 4, 5, None]
EVERY_ID = [1, 2, 3, 4, 5]
EXPECTED_IDS = {
    "personal data": EVERY_ROW,
    "sentence pieces": EVERY_ROW,
    "quality classifier": EVERY_ROW,
    "quality rules": EVERY_ROW,
    "token counts": EVERY_ROW,
    "toxicity": EVERY_ROW,
    "token files": EVERY_ID,
    "repeated runs": EVERY_ID,
    "repeated passages": EVERY_ID,
    "benchmark leaks": EVERY_ID,
    "similarity classes": EVERY_ID,
}
EXPECTED_IDS_BY_STAGE = [
    [3, 3, 4, 4, 5, None],
    [3, 4, 5],
    EVERY_ID,
    EVERY_ID,
    EVERY_ROW,
]


@pytest.fixture
def odd_docs(table):
    return table(EDGE_CASE_ROWS, SCHEMA).withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture
def operators(spark, small_dir, span_model, tmp_path):
    labels, benchmark = (
        read_table(spark, small_dir, name) for name in ("labels", "benchmark")
    )

    def round_trip_token_files(docs):
        write_token_files(
            docs,
            str(tmp_path),
            queries.resolve_tokenizer_path(queries.WORD_TOKENIZER),
            2,
            by_word=True,
        )
        return read_token_files(spark, str(tmp_path))

    return {
        "personal data": lambda docs: redact_pii(with_pii_spans(docs, span_model)),
        "sentence pieces": lambda docs: with_piece_ids(
            docs, queries.resolve_tokenizer_path(queries.PIECE_MODEL)
        ),
        "quality classifier": lambda docs: with_quality_scores(
            docs, train_quality_model(docs, labels)
        ),
        "quality rules": judge_by_rules,
        "token counts": lambda docs: with_token_counts(
            docs, queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
        ),
        "toxicity": lambda docs: score_corpus(docs, labels)[1],
        "token files": round_trip_token_files,
        "repeated runs": without_repeated_runs,
        "repeated passages": without_repeated_passages,
        "benchmark leaks": lambda docs: with_contamination(
            docs, split_question_answer(benchmark)
        ),
        "similarity classes": similarity_classes,
    }


def collect_sorted_ids(rows) -> list:
    return sorted(
        (row.doc_id for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )


def test_deduplicate_by_id_keeps_row_with_max_text(table):
    assert rows_of(deduplicate_by_id(table(EDGE_CASE_ROWS, SCHEMA))) == [
        EDGE_CASE_ROWS[index] for index in (0, 1, 2, 5, 6)
    ]


@pytest.mark.parametrize("name", EXPECTED_IDS)
def test_operator_handles_edge_case_rows(operators, odd_docs, name):
    result = operators[name](odd_docs)
    assert len(set(result.columns)) == len(result.columns)
    rows = result.drop("text", "lang", "source", "n_chars").collect()
    assert collect_sorted_ids(rows) == EXPECTED_IDS[name]
    assert not [row for row in rows if None in row[1:]]


@pytest.mark.parametrize("name", EXPECTED_IDS)
def test_operator_returns_no_rows_for_empty_input(operators, table, name):
    assert operators[name](table([], SCHEMA)).collect() == []


@pytest.mark.parametrize("name", EXPECTED_IDS)
def test_operator_handles_all_null_or_empty_text(operators, table, name):
    assert collect_sorted_ids(
        operators[name](table(EDGE_CASE_ROWS[:2], SCHEMA)).collect()
    ) == [1, 2]


@pytest.mark.parametrize(
    "place", range(5), ids=[name for name, _ in corpus_pipeline.STAGES]
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, small_dir, odd_docs, place
):
    _, stage = corpus_pipeline.STAGES[place]
    result = stage(spark, odd_docs, small_dir)
    rows = result.collect()
    assert collect_sorted_ids(rows) == EXPECTED_IDS_BY_STAGE[place]
    if stage is not corpus_pipeline.encode_pieces:
        assert result.dtypes == odd_docs.dtypes
        assert all(
            row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
        )
    assert stage(spark, odd_docs.limit(0), small_dir).collect() == []


def test_sql_only_operators_have_no_python_in_query_plan(
    spark, operators, small_dir, capsys
):
    docs = read_table(spark, small_dir, "documents")
    for result in (
        operators["personal data"](docs),
        with_text_metrics(docs),
        without_repeated_runs(docs),
    ):
        result.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
