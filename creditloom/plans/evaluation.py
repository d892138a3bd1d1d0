"""Evaluation metrics for a stored model, and drift between labelled and unlabelled applications."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.columns import LABEL, EXTERNAL_SCORE_COLUMNS, DEMOGRAPHIC_COLUMNS
from creditloom.functions.decisions import default_probability
from creditloom.functions.outcomes import CONFUSION_MATRIX_CELLS, PayoffMatrix, f_beta
from creditloom.models.stored import LABELLED, UNLABELLED, StoredModel
from creditloom.models.trees import BASIC_MODEL, FULL_MODEL, with_margin
from creditloom.operators import metrics
from creditloom.operators.reshape import name_at, stack, stack_values, union_all
from creditloom.operators.stability import compute_psi
from creditloom.sources.tables import read_tables
from creditloom.workspace import stored


def confusion_matrix(
    spark: SparkSession,
    input_dir: str,
    model_name: str = BASIC_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the model's confusion matrix on the labelled applications."""
    scored_df = StoredModel.load(spark, input_dir, model_name, model_dir).scored(
        LABELLED
    )
    return metrics.confusion_matrix(scored_df, _predicted_label())


def roc_curve(
    spark: SparkSession,
    input_dir: str,
    model_name: str = BASIC_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the model's exact ROC curve."""
    scored_df = StoredModel.load(spark, input_dir, model_name, model_dir).scored(
        LABELLED
    )
    return metrics.roc_curve(scored_df, "margin").withColumnRenamed(
        "min_score", "min_margin"
    )


def approx_roc_curve(
    spark: SparkSession,
    input_dir: str,
    model_name: str = BASIC_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Approximate the model's ROC curve with 99 points, so it can be plotted for any portfolio size."""
    scored_df = StoredModel.load(spark, input_dir, model_name, model_dir).scored(
        LABELLED
    )
    return metrics.roc_summary(scored_df, "margin").withColumnRenamed(
        "cut", "cut_margin"
    )


def roc_auc(
    spark: SparkSession,
    input_dir: str,
    model_name: str = BASIC_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the exact AUC of the model and of each external score (negated, since lower means riskier)."""
    risk_exprs = {
        "model": F.col("margin"),
        **{score: -F.col(score) for score in EXTERNAL_SCORE_COLUMNS},
    }
    model = StoredModel.load(spark, input_dir, model_name, model_dir)
    scores_df = stack(
        model.with_applications(model.scored(LABELLED), LABELLED).withColumns(
            risk_exprs
        ),
        list(risk_exprs),
        [LABEL],
    )
    auc_df = metrics.roc_auc(scores_df, "value", by=["place"])
    return auc_df.select(
        name_at(list(risk_exprs)).alias("scorer"), "n_repaid", "n_defaulted", "auc"
    )


def business_score(
    spark: SparkSession,
    input_dir: str,
    payoffs: PayoffMatrix = PayoffMatrix(),
    model_name: str = BASIC_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the gain, business score and F2 for the model and for the grant-all and refuse-all baselines."""
    tn, fp, fn, tp = map(F.col, CONFUSION_MATRIX_CELLS)
    policies = {
        "model": (tn, fp, fn, tp),
        "grant_all": (tn + fp, 0, fn + tp, 0),
        "refuse_all": (0, tn + fp, 0, fn + tp),
    }

    def build_policy_struct(policy: str) -> Column:
        count_cols = (
            F.lit(count).cast("long").alias(cell)
            for count, cell in zip(policies[policy], CONFUSION_MATRIX_CELLS)
        )
        return F.struct(F.lit(policy).alias("policy"), *count_cols)

    scored_df = StoredModel.load(spark, input_dir, model_name, model_dir).scored(
        LABELLED
    )
    counts_df = scored_df.agg(*metrics.confusion_counts(_predicted_label()))
    return counts_df.select(
        F.inline(F.array(*map(build_policy_struct, policies)))
    ).withColumns(
        {
            "gain": payoffs.gain(),
            "business_score": payoffs.business_score(),
            "f2": F.bround(f_beta(2), 3),
        }
    )


def threshold_sweep(
    spark: SparkSession,
    input_dir: str,
    payoffs: PayoffMatrix = PayoffMatrix(),
    model_name: str = BASIC_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the business score at each refusal threshold, to compare the 50% threshold with the optimal one."""
    scored_df = StoredModel.load(spark, input_dir, model_name, model_dir).scored(
        LABELLED
    )
    return metrics.threshold_sweep(
        scored_df.withColumn("p_default", default_probability("margin")),
        "p_default",
        payoffs,
    )


def metrics_by_segment(
    spark: SparkSession,
    input_dir: str,
    payoffs: PayoffMatrix = PayoffMatrix(),
    model_name: str = BASIC_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute refusal counts, business score and AUC per demographic segment, such as gender or occupation."""
    model = StoredModel.load(spark, input_dir, model_name, model_dir)
    scored_df = model.with_applications(model.scored(LABELLED), LABELLED)
    segments_df = stack_values(
        scored_df, DEMOGRAPHIC_COLUMNS, [LABEL, "margin"], "string"
    )
    return metrics.roc_auc(
        segments_df, "margin", by=["place", "value"], threshold=0.0
    ).select(
        name_at(DEMOGRAPHIC_COLUMNS).alias("feature"),
        F.col("value").alias("category"),
        "n_repaid",
        "n_defaulted",
        "fp",
        "tp",
        payoffs.business_score().alias("business_score"),
        "auc",
    )


def population_stability(
    spark: SparkSession,
    input_dir: str,
    model_name: str = FULL_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the PSI of the model's margin and features between labelled and unlabelled applicants."""
    model = StoredModel.load(spark, input_dir, model_name, model_dir)
    sources = read_tables(spark, input_dir)
    features_df = model.inputs_of(
        union_all([sources[LABELLED], sources[UNLABELLED]]), sources
    )
    columns = [*model.trees.features, "margin"]
    return compute_psi(
        stored(
            with_margin(features_df, model.trees).select(LABEL, *columns),
            "scored-features",
        ),
        columns,
    )


def _predicted_label() -> Column:
    return (F.col("margin") > 0).cast("int")
