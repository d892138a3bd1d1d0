"""Shared fixtures for the Spark session and input data directories."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from creditloom.session import create_session
from creditloom.sources.schemas import APPLICATION_SOURCE_SCHEMAS, SOURCE_SCHEMAS
from creditloom.sources.tables import local_table
from tests.helpers import sample_dir

_KEYED_TABLES = (
    "application_train",
    "application_test",
    "bureau",
    "previous_application",
)
_TABLES = (
    *SOURCE_SCHEMAS,
    "application_lines",
    "score_requests",
    "column_dictionary",
    "model_trees",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        settings={
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a ``table(rows, schema)`` factory for small DataFrames."""
    return partial(local_table, spark)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span many partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    """Copy the small dataset, injecting nulls, duplicate rows and all-null columns."""
    output_dir = tmp_path_factory.mktemp("awkward")
    rng = np.random.default_rng(1)
    all_null_columns = {
        ("application_train", "ext_source_1"),
        ("previous_application", "cnt_payment"),
    }
    for name in _TABLES:
        data = pq.read_table(f"{small_dir}/{name}.parquet")
        for idx, column in enumerate(
            data.column_names if name in SOURCE_SCHEMAS else ()
        ):
            if column != "target" and not (name in _KEYED_TABLES and idx == 0):
                null_mask = rng.random(len(data)) < (
                    1 if (name, column) in all_null_columns else 0.05
                )
                data = data.set_column(
                    idx, column, pc.if_else(null_mask, None, data[column])
                )
        if name not in (*_KEYED_TABLES, "column_dictionary", "model_trees"):
            data = pa.concat_tables(
                [data, data.take(rng.integers(len(data), size=len(data) // 10))]
            )
        pq.write_table(
            data.take(rng.permutation(len(data))), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def bare_dir(small_dir, tmp_path_factory):
    """Create a minimal dataset: four rows per application table, no loan defaults, null gender and no history."""
    output_dir = tmp_path_factory.mktemp("bare")
    for name in _TABLES:
        data = pq.read_table(f"{small_dir}/{name}.parquet")
        if name in APPLICATION_SOURCE_SCHEMAS:
            data = (
                data.filter(pc.field("target") == 0)
                if "target" in data.column_names
                else data
            ).slice(0, 4)
            data = data.set_column(
                data.column_names.index("code_gender"),
                "code_gender",
                pa.nulls(4, pa.string()),
            )
        elif name != "model_trees":
            data = data.slice(0, 0)
        pq.write_table(data, output_dir / f"{name}.parquet")
    return str(output_dir)
