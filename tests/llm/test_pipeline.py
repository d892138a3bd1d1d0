"""Test the pipeline end to end on sample data, checking each stage against a reference computed from its input."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from creditloom.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from creditloom.sources.tables import read_table
from creditloom.workspace import stored
from tests.helpers import read_pandas, rows_of
from tests.llm import brute_force

SYNTHETIC_IDS = (2**40, 2**40 + 1)


@pytest.fixture
def input_dir(medium_dir, tmp_path):
    """Copy the sample tables and add two synthetic near-duplicates: one with extra spaces, one with an extra word."""
    docs = pq.read_table(f"{medium_dir}/documents.parquet")
    original = docs.sort_by("doc_id").slice(0, 1).to_pylist()[0]
    respaced = "\n".join(
        line.replace(" ", "  ", 1) for line in original["text"].split("\n")
    )
    texts = zip(SYNTHETIC_IDS, [respaced, f"{original['text']} indeed"])
    near_duplicates = [
        original | {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in texts
    ]
    pq.write_table(
        pa.concat_tables([docs, pa.Table.from_pylist(near_duplicates, docs.schema)]),
        tmp_path / "documents.parquet",
    )
    for name in ("labels", "benchmark"):
        shutil.copy(f"{medium_dir}/{name}.parquet", tmp_path)
    return str(tmp_path)


def test_each_stage_processes_full_output_of_previous_stage(spark, input_dir):
    sample_texts = (
        read_pandas(input_dir, "documents").set_index("doc_id").text.to_dict()
    )
    stage_dfs = [read_table(spark, input_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], input_dir), name))
        assert (
            stage_dfs[-1].dtypes == stage_dfs[0].dtypes
            and stage_dfs[-1].where("n_chars != length(text)").isEmpty()
        )
    filtered, line_deduped, doc_deduped, decontaminated = (
        dict(rows_of(docs.select("doc_id", "text"))) for docs in stage_dfs[1:]
    )

    labels = read_pandas(input_dir, "labels")
    is_kept = labels.doc_id.isin(filtered)
    assert filtered.items() <= sample_texts.items()
    assert is_kept[(labels.quality == 1) & (labels.toxic == 0)].mean() > 0.98
    assert is_kept[labels.quality == 0].mean() < 0.05

    expected_line_deduped = brute_force.remove_duplicate_line_spans(
        filtered, 1, close_gaps=True
    )
    assert line_deduped == {
        doc_id: text for doc_id, text in expected_line_deduped.items() if text.strip()
    }
    versions = line_deduped, {doc_id: filtered[doc_id] for doc_id in line_deduped}
    canonical_ids_after, canonical_ids_before = (
        {
            canonical_id
            for _, canonical_id, _ in brute_force.cluster_near_duplicates(texts)
        }
        for texts in versions
    )
    assert doc_deduped == {
        doc_id: line_deduped[doc_id]
        for doc_id in canonical_ids_after & canonical_ids_before
    }
    assert line_deduped.keys() - doc_deduped.keys() > set(SYNTHETIC_IDS)
    cluster_ids = [
        canonical_id
        for doc_id, canonical_id, _ in brute_force.cluster_near_duplicates(filtered)
        if doc_id in doc_deduped
    ]
    assert len(set(cluster_ids)) == len(cluster_ids)
    benchmark_items = read_pandas(input_dir, "benchmark").text
    assert decontaminated == {
        doc_id: text
        for doc_id, text in doc_deduped.items()
        if not any(item in text for item in benchmark_items)
    }
    assert (
        len(sample_texts)
        > len(filtered)
        > len(line_deduped)
        > len(doc_deduped)
        > len(decontaminated)
    )

    model = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    expected = [
        (doc_id, model.encode(text), True) for doc_id, text in decontaminated.items()
    ]
    assert rows_of(corpus_pipeline.run(spark, input_dir)) == expected
