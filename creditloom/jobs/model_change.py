"""Impact analysis for replacing the production model with a candidate model."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.columns import APPLICANT_ID, LABEL
from creditloom.features.applications import union_valid_applications
from creditloom.features.table import labelled, unlabelled
from creditloom.functions.decisions import decision, default_probability
from creditloom.functions.outcomes import PayoffMatrix
from creditloom.models.stored import LABELLED, UNLABELLED, StoredModel
from creditloom.models.trees import BASIC_MODEL, FULL_MODEL, with_margin
from creditloom.operators.categories import class_counts
from creditloom.operators.metrics import roc_auc
from creditloom.operators.reshape import union_all
from creditloom.sources.tables import (
    local_table,
    read_tables,
    write_table,
    write_tables,
)
from creditloom.workspace import resolve_output_folder, stored

_MODEL_ROLES = ("old", "new")


def assess_model_change(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    old_model_name: str = BASIC_MODEL,
    new_model_name: str = FULL_MODEL,
    old_model_dir: str | None = None,
    new_model_dir: str | None = None,
    payoffs: PayoffMatrix = PayoffMatrix(),
) -> DataFrame:
    """Score all valid applications with two stored models, and report which decisions the new model would change.

    Writes and returns ``transitions``, with one row for each of the four (old, new) decision pairs: application counts
    by outcome, the ``gain_change`` on labelled rows, and both AUCs. Also writes ``model_metrics``, with each model's
    AUC, confusion matrix and business score, and ``changed_decisions`` for the unlabelled applicants.
    """
    folder = resolve_output_folder(spark, output_dir, "model-change")
    sources = read_tables(spark, input_dir)
    applications_df = union_valid_applications(sources[LABELLED], sources[UNLABELLED])

    def compute_margins(role: str, model_name: str, model_dir: str | None) -> DataFrame:
        model = StoredModel.load(spark, input_dir, model_name, model_dir)
        scored_df = with_margin(model.inputs_of(applications_df, sources), model.trees)
        return scored_df.select(APPLICANT_ID, LABEL, F.col("margin").alias(role))

    old_df = compute_margins("old", old_model_name, old_model_dir)
    new_df = compute_margins("new", new_model_name, new_model_dir)
    margins_df = stored(old_df.join(new_df.drop(LABEL), APPLICANT_ID), "margins")
    metrics_df = roc_auc(
        labelled(margins_df).unpivot(LABEL, list(_MODEL_ROLES), "model", "margin"),
        "margin",
        ["model"],
        0.0,
    )
    metrics_df = write_table(
        metrics_df.withColumn("business_score", payoffs.business_score()),
        folder,
        "model_metrics",
    )
    auc_by_model = dict(metrics_df.select("model", "auc").collect())
    auc_columns = {
        f"{role}_auc": F.lit(auc_by_model.get(role)).cast("double")
        for role in _MODEL_ROLES
    }

    decisions_df = margins_df.withColumns(
        {f"{role}_decision": decision(_refusal_flag(role)) for role in _MODEL_ROLES}
    )
    probability_columns = [
        default_probability(role).alias(f"{role}_p_default") for role in _MODEL_ROLES
    ]
    changed_df = unlabelled(decisions_df).filter("old_decision != new_decision")
    outputs = {
        "transitions": _aggregate_transitions(decisions_df, payoffs).withColumns(
            auc_columns
        ),
        "changed_decisions": changed_df.select(
            APPLICANT_ID, "old_decision", "new_decision", *probability_columns
        ).orderBy(APPLICANT_ID),
    }
    return write_tables(outputs, folder)["transitions"]


def _refusal_flag(role: str) -> Column:
    return (F.col(role) > 0).cast("int")


def _aggregate_transitions(decisions_df: DataFrame, payoffs: PayoffMatrix) -> DataFrame:
    # Placeholder rows keep decision pairs with no applications in the result, without affecting the aggregates.
    decision_pairs = product(["granted", "refused"], repeat=2)
    placeholders_df = local_table(
        decisions_df.sparkSession,
        decision_pairs,
        "old_decision string, new_decision string",
    )
    old_payoff, new_payoff = (
        payoffs.worth_of(F.col(LABEL), _refusal_flag(role)) for role in _MODEL_ROLES
    )
    return (
        union_all([decisions_df, placeholders_df])
        .groupBy("old_decision", "new_decision")
        .agg(
            *class_counts(),
            F.count_if(F.col(APPLICANT_ID).isNotNull() & F.isnull(LABEL)).alias(
                "n_unlabelled"
            ),
            F.coalesce(F.sum(new_payoff - old_payoff), F.lit(0)).alias("gain_change"),
        )
    )
