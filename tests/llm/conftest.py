"""Shared fixtures for the corpus operator tests."""

import pytest

from creditloom.llm.pii import train_span_model
from creditloom.llm.pii_examples import generate_synthetic_examples
from tests.helpers import read_pandas
from tests.llm.corpora import SCHEMA


@pytest.fixture
def corpus(table):
    """Return a ``corpus(texts)`` DataFrame factory that takes an id-to-text dict or a list of texts (ids from 0)."""
    return lambda texts: table(
        texts.items() if isinstance(texts, dict) else enumerate(texts), SCHEMA
    ).repartition(3)


@pytest.fixture(scope="session")
def sample_texts(medium_dir):
    """Return the sample document texts keyed by id."""
    return (
        read_pandas(medium_dir, "documents")
        .set_index("doc_id")
        .sort_index()
        .text.to_dict()
    )


@pytest.fixture(scope="session")
def span_model(spark):
    return train_span_model(generate_synthetic_examples(spark))
