"""Pairs a saved model with the logic that builds its inputs, so that jobs are model-agnostic."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from creditloom.columns import APPLICANT_ID, LABEL
from creditloom.concurrency import map_concurrently
from creditloom.features.table import (
    ENCODING,
    FeatureEncoding,
    Sources,
    feature_table,
    read_encoding,
    filter_sources_by_applications,
)
from creditloom.models.trees import BASIC_MODEL, TreeEnsemble, load_trees, with_margin
from creditloom.sources.folders import is_complete
from creditloom.sources.tables import document_path, read_table, read_tables
from creditloom.workspace import stored

LABELLED = "application_train"
UNLABELLED = "application_test"


@dataclass(frozen=True)
class StoredModel:
    """A saved model and the directory of source tables that it scores.

    The ``basic`` model reads raw application columns. All other models read the feature table, using the encoding
    published with the model if there is one.
    """

    spark: SparkSession
    input_dir: str
    name: str
    trees: TreeEnsemble
    encoding: FeatureEncoding | None
    stored_inputs: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        input_dir: str,
        name: str,
        model_dir: str | None = None,
    ) -> Self:
        """Load the named model from ``model_dir``, which defaults to ``input_dir``."""
        folder = model_dir or input_dir
        encoding = (
            read_encoding(spark, folder)
            if is_complete(spark, document_path(folder, ENCODING))
            else None
        )
        return cls(spark, input_dir, name, load_trees(spark, folder, name), encoding)

    def with_stored_inputs(self) -> Self:
        """Return this model with its :meth:`inputs` materialised, for jobs that read them more than once."""
        if self.name == BASIC_MODEL:
            return self
        tables = (LABELLED, UNLABELLED)
        input_dfs = map_concurrently(
            self.spark, lambda table: stored(self.inputs(table), "model-inputs"), tables
        )
        return replace(self, stored_inputs=dict(zip(tables, input_dfs)))

    def inputs(self, table: str) -> DataFrame:
        """Return the model inputs for each application in the ``LABELLED`` or ``UNLABELLED`` table."""
        if table in self.stored_inputs:
            return self.stored_inputs[table]
        if self.name == BASIC_MODEL:
            return read_table(self.spark, self.input_dir, table)
        sources = read_tables(self.spark, self.input_dir)
        return self.inputs_of(sources[table], sources)

    def inputs_of(self, applications_df: DataFrame, sources: Sources) -> DataFrame:
        """Return :meth:`inputs` for the given applications, computing only the model's features from their histories."""
        if self.name == BASIC_MODEL:
            return applications_df
        filtered_sources = filter_sources_by_applications(applications_df, sources)
        features = self.trees.features
        df = feature_table(
            filtered_sources,
            self.encoding or FeatureEncoding.learn(sources, categories=False),
            features,
        )
        if self.encoding or set(features) <= set(df.columns):
            return df
        return feature_table(filtered_sources, FeatureEncoding.learn(sources), features)

    def scored(self, table: str) -> DataFrame:
        """Return :meth:`inputs` with the model's ``margin`` column added."""
        return with_margin(self.inputs(table), self.trees)

    def with_applications(self, results_df: DataFrame, table: str) -> DataFrame:
        """Join results derived from :meth:`inputs` back to the raw applications, replacing the feature columns."""
        if self.name == BASIC_MODEL:
            return results_df
        return read_table(self.spark, self.input_dir, table).join(
            results_df.drop(LABEL, *self.trees.features), APPLICANT_ID
        )
