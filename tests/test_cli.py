"""Tests for the CLI and the output tables of the reporting jobs."""

import pandas as pd
import pytest

from creditloom import cli
from creditloom.sources.csv_files import write_csv
from creditloom.sources.schemas import SOURCE_SCHEMAS
from creditloom.sources.tables import read_tables
from tests.helpers import assert_same_table, read_pandas


@pytest.fixture
def run(spark, tmp_path):
    """Provide ``run(command, *options)``, which runs a CLI command and returns its full result."""

    def run_command(*args: object) -> pd.DataFrame:
        cli.main([*map(str, args), "--save", str(tmp_path / "result")])
        return pd.read_parquet(tmp_path / "result")

    return run_command


def list_table_names(directory) -> set[str]:
    return {path.stem for path in directory.glob("*.parquet")}


def test_help_lists_jobs_streams_and_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {"files-to-decisions", "serve-score-requests", "roc-auc"} <= set(
        capsys.readouterr().out.split()
    )


def test_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["score-portfolio", "--input-dir", "anywhere"])
    assert "--output-dir" in capsys.readouterr().err


def test_source_tables_round_trip_through_csv(spark, run, awkward_dir, tmp_path):
    sources = read_tables(spark, awkward_dir)
    for name, df in sources.items():
        write_csv(df, str(tmp_path / "csv"), name)
    report = run(
        "load-source-files", "--input-dir", tmp_path / "csv", "--output-dir", tmp_path
    )
    assert len(report) == sum(map(len, SOURCE_SCHEMAS.values()))
    for name, loaded_df in read_tables(spark, str(tmp_path)).items():
        assert_same_table(loaded_df, sources[name])


def test_malformed_lines_are_quarantined_with_raw_text(run, medium_dir, tmp_path):
    parsed = run(
        "ingest-application-lines", "--input-dir", medium_dir, "--output-dir", tmp_path
    )
    malformed_ids = parsed.line_id[parsed.fault.notna()]
    raw_lines = (
        read_pandas(medium_dir, "application_lines").set_index("line_id").line_text
    )
    assert len(malformed_ids) and read_pandas(tmp_path, "quarantine").set_index(
        "line_id"
    ).line_text.to_dict() == {
        line_id: text for line_id, text in raw_lines[malformed_ids].items()
    }
    assert len(read_pandas(tmp_path, "applications")) == len(parsed) - len(
        malformed_ids
    )


def test_profile_sources_writes_all_tables(run, small_dir, tmp_path):
    run("profile-sources", "--input-dir", small_dir, "--output-dir", tmp_path)
    assert list_table_names(tmp_path) == {
        "summary",
        "columns",
        "missing_values",
        *(f"preview_{name}" for name in SOURCE_SCHEMAS),
    }
    assert len(read_pandas(tmp_path, "preview_bureau")) == 5


def test_settings_can_be_overridden_with_json(run, small_dir):
    policies = run(
        "business-score",
        "--input-dir",
        small_dir,
        "--payoffs",
        '{"granted_and_defaulted": -3}',
    )
    assert list(policies.gain) == list(policies.tn - policies.fp - 3 * policies.fn)


def test_grid_search_accepts_json_grid(run, small_dir, tmp_path):
    grid = '{"n_trees": [2, 3], "max_depth": [1]}'
    results = run(
        "forest-grid-search",
        "--input-dir",
        small_dir,
        "--output-dir",
        tmp_path,
        "--grid",
        grid,
    )
    assert sorted(zip(results.n_trees, results.max_depth)) == [(2, 1), (3, 1)]


def test_find_client_filters_by_applicant_id(run, small_dir):
    bureau = read_pandas(small_dir, "bureau")
    applicant_id = int(bureau.sk_id_curr.mode()[0])
    result = run(
        "find-client",
        "--input-dir",
        small_dir,
        "--table",
        "bureau",
        "--applicant",
        applicant_id,
    )
    assert set(result.sk_id_bureau) == set(
        bureau.sk_id_bureau[bureau.sk_id_curr == applicant_id]
    )


def test_refresh_merges_monthly_load(run, small_dir, tmp_path):
    pos_features = run(
        "refresh-pos-cash-features",
        "--input-dir",
        small_dir,
        "--output-dir",
        tmp_path / "pos",
        "--load",
        7,
    )
    assert set(pos_features.last_load) == {7}
    assert (
        pos_features.pos_count.sum()
        == read_pandas(small_dir, "pos_cash_balance").sk_id_curr.count()
    )


def test_stream_processes_all_requests_in_feed_dir(run, small_dir, tmp_path):
    requests = read_pandas(small_dir, "score_requests").astype({"sk_id_curr": "Int64"})
    (tmp_path / "feed").mkdir()
    requests.to_parquet(tmp_path / "feed" / "requests.parquet")
    stream_args = [
        "--feed-dir",
        tmp_path / "feed",
        "--progress-dir",
        tmp_path / "progress",
    ]
    responses = run(
        "serve-score-requests",
        "--input-dir",
        small_dir,
        "--output-dir",
        tmp_path / "answers",
        *stream_args,
    )
    assert sorted(responses.request_id) == sorted(set(requests.request_id))
