"""Tests for serving a published model and rescoring changed applications."""

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from creditloom.features.table import MissingColumnsError, feature_table
from creditloom.jobs import new_applications
from creditloom.models.learners import Boosting
from creditloom.sources.schemas import APPLICATION_SCHEMA, HISTORY_SOURCE_SCHEMAS
from creditloom.sources.tables import read_tables, write_table, write_tables
from tests.helpers import symlink_tables, read_pandas, rows_of


def write_application_lines(lines, tables_dir: str, target_dir) -> str:
    """Create an input directory with synthetic application lines from (day, applicant ID, gender) tuples."""
    input_dir = symlink_tables(tables_dir, target_dir, without="application_lines")
    padding = "," * (len(APPLICATION_SCHEMA) - 3)
    rows = [
        {
            "line_id": day,
            "exported_at": datetime(2024, 3, day),
            "line_text": f"{applicant_id},,{gender}{padding}",
        }
        for day, applicant_id, gender in lines
    ]
    pq.write_table(pa.Table.from_pylist(rows), f"{input_dir}/application_lines.parquet")
    return input_dir


def test_new_applications_are_scored_using_only_the_saved_model(
    spark, small_dir, tmp_path
):
    initial_df = new_applications.decide_after_training(
        spark, small_dir, str(tmp_path), Boosting(8, min_leaf_rows=5)
    )
    initial = initial_df.toPandas().set_index("sk_id_curr")
    train, test = (
        read_pandas(small_dir, f"application_{x}").query("code_gender != 'XNA'")
        for x in ("train", "test")
    )
    categoricals = test.set_index("sk_id_curr").select_dtypes("object")
    is_unseen = categoricals.notna() & ~categoricals.isin(train.to_dict("list"))
    assert initial.unseen_columns.map(list).to_dict() == {
        key: list(row.index[row]) for key, row in is_unseen.iterrows()
    }

    def score_applications(name: str, sources: dict) -> pd.DataFrame:
        write_tables(sources, str(tmp_path / name))
        decisions_df = new_applications.decide_new_applications(
            spark, str(tmp_path / name), str(tmp_path / "model")
        )
        return decisions_df.toPandas().set_index("sk_id_curr")

    # Resubmit half of the applications, injecting unseen categories into one of them.
    sources = read_tables(
        spark, small_dir, ["application_test", *HISTORY_SOURCE_SCHEMAS]
    )
    subset = initial[::2]
    modified_id = subset.unseen_columns.map(len).idxmin()
    modified_columns = {
        "application_test": ["occupation_type", "flag_own_car"],
        "pos_cash_balance": ["name_contract_status"],
    }
    for name, columns in modified_columns.items():
        overrides = {
            column: F.expr(f"if(sk_id_curr = {modified_id}, 'never seen', {column})")
            for column in columns
        }
        sources[name] = (
            sources[name]
            .withColumns(overrides)
            .where(F.col("sk_id_curr").isin(subset.index.tolist()))
        )
    rescored = score_applications("half", sources)
    assert list(rescored.unseen_columns[modified_id]) == [
        "flag_own_car",
        "occupation_type",
    ]
    assert (
        rescored.flag_own_car[modified_id] == -1
        and 0 < rescored.p_default[modified_id] < 1
    )
    pd.testing.assert_frame_equal(rescored.drop(modified_id), subset.drop(modified_id))

    for name, column in [
        ("application_test", "ext_source_2"),
        ("bureau", "credit_type"),
    ]:
        with pytest.raises(MissingColumnsError, match=column):
            score_applications(column, sources | {name: sources[name].drop(column)})
