"""Exact Shapley (SHAP) explanations for stored models. Positive values increase the predicted risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.columns import APPLICANT_ID
from creditloom.models import explanations
from creditloom.models.shapley import Explainer, with_attributions
from creditloom.models.stored import LABELLED, UNLABELLED, StoredModel
from creditloom.models.trees import BASIC_MODEL, FULL_MODEL


def tree_attributions(
    spark: SparkSession,
    input_dir: str,
    model_name: str = BASIC_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Decompose each unlabelled applicant's margin into a base value and one SHAP value per feature."""
    model = StoredModel.load(spark, input_dir, model_name, model_dir)
    explainer = Explainer.by_cover(model.trees)
    explained_df = with_attributions(model.scored(UNLABELLED), explainer)
    attributions_df = explanations.attribution_rows(
        explained_df, explainer.trees.features, [APPLICANT_ID, "margin"]
    )
    return attributions_df.select(
        APPLICANT_ID,
        "feature",
        "phi",
        F.lit(explainer.base_value).alias("base_value"),
        "margin",
    )


def background_attributions(
    spark: SparkSession,
    input_dir: str,
    model_name: str = BASIC_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute each labelled applicant's SHAP values, using all labelled applicants as the background dataset."""
    model = StoredModel.load(spark, input_dir, model_name, model_dir)
    background_df = model.inputs(LABELLED)
    explainer = Explainer.against(model.trees, background_df)
    explained_df = with_attributions(background_df, explainer)
    attributions_df = explanations.attribution_rows(
        explained_df, explainer.trees.features, [APPLICANT_ID]
    )
    return attributions_df.withColumn("base_value", F.lit(explainer.base_value))


def global_importance(
    spark: SparkSession,
    input_dir: str,
    model_name: str = BASIC_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the model's features by mean absolute SHAP value over the labelled applications."""
    model = StoredModel.load(spark, input_dir, model_name, model_dir)
    explained_df = with_attributions(
        model.inputs(LABELLED), Explainer.by_cover(model.trees)
    )
    return explanations.importance(explained_df, model.trees.features)


def top_reasons(
    spark: SparkSession,
    input_dir: str,
    n: int = explanations.DEFAULT_REASONS,
    model_name: str = BASIC_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the ``n`` features that contribute most to each unlabelled applicant's score."""
    model = StoredModel.load(spark, input_dir, model_name, model_dir)
    explained_df = with_attributions(
        model.inputs(UNLABELLED), Explainer.by_cover(model.trees)
    )
    return explanations.reason_rows(explained_df, model.trees.features, APPLICANT_ID, n)


def refusal_reasons(
    spark: SparkSession,
    input_dir: str,
    model_name: str = FULL_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Count refused unlabelled applicants by the engineered feature that is their main refusal reason."""
    model = StoredModel.load(spark, input_dir, model_name, model_dir)
    trees = model.trees
    refused_df = model.scored(UNLABELLED).filter("margin > 0").select(*trees.features)
    counts_df = explanations.main_reason_counts(
        with_attributions(refused_df, Explainer.by_cover(trees)), trees.features
    )
    return counts_df.withColumnRenamed("n_rows", "n_refused")
