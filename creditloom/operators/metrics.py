"""Binary classification metrics: confusion counts, ROC curves, AUC and gain by threshold."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.columns import DEFAULTED, LABEL, REPAID
from creditloom.functions.numeric import percent
from creditloom.functions.outcomes import CONFUSION_MATRIX_CELLS, PayoffMatrix
from creditloom.operators.categories import class_counts
from creditloom.operators.ordering import with_running_totals
from creditloom.operators.quantiles import Distribution
from creditloom.operators.reshape import union_all
from creditloom.sources.tables import local_table
from creditloom.workspace import checkpointed

# Maps each confusion matrix cell to its (label, prediction) pair.
_OUTCOMES = dict(
    zip(
        CONFUSION_MATRIX_CELLS,
        [(REPAID, 0), (REPAID, 1), (DEFAULTED, 0), (DEFAULTED, 1)],
    )
)


def confusion_counts(predicted: Column) -> list[Column]:
    """Return the aggregate expressions ``tn``, ``fp``, ``fn`` and ``tp`` for a 0/1 prediction."""
    return [
        F.count_if((F.col(LABEL) == label) & (predicted == prediction)).alias(cell)
        for cell, (label, prediction) in _OUTCOMES.items()
    ]


def confusion_matrix(scored_df: DataFrame, predicted: Column) -> DataFrame:
    """Return one row per confusion matrix cell, with its count and percentage of the total."""
    cell_structs = ", ".join(
        f"struct({label} AS {LABEL}, {prediction} AS prediction, '{cell.upper()}' AS cell, {cell} AS n_rows)"
        for cell, (label, prediction) in _OUTCOMES.items()
    )
    counts = scored_df.agg(*confusion_counts(predicted))
    cells_df = counts.selectExpr(
        f"inline(array({cell_structs}))",
        f"{' + '.join(CONFUSION_MATRIX_CELLS)} AS total",
    )
    return cells_df.withColumn("pct", percent("n_rows", "total")).drop("total")


def roc_points(
    scored_df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return class counts per distinct non-null score, with running totals in descending score order."""
    non_null_df = scored_df.filter(F.col(score_col).isNotNull())
    counts = non_null_df.groupBy(*by, F.col(score_col).alias("score")).agg(
        *class_counts()
    )
    return with_running_totals(counts, -F.col("score"), ["n_repaid", "n_defaulted"], by)


def roc_auc(
    scored_df: DataFrame,
    score_col: str,
    by: Sequence[str] = (),
    threshold: float | None = None,
) -> DataFrame:
    """Compute class counts and the exact ``auc`` per group. The AUC is null if either class is absent.

    The AUC is the fraction of (defaulted, repaid) pairs in which the defaulted row scores higher, with ties
    counted as half. It is derived from running totals, so the pairs are never materialized. If ``threshold``
    is given, the confusion counts for rejecting scores above it are computed in the same pass.
    """

    def sum_or_zero(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    repaid = F.col("n_repaid")
    defaulted = F.col("n_defaulted")
    concordant_pairs = F.sum(repaid * (F.col("n_defaulted_running") - defaulted / 2))
    agg_exprs = [
        sum_or_zero(repaid).alias("n_repaid"),
        sum_or_zero(defaulted).alias("n_defaulted"),
        F.try_divide(
            concordant_pairs, F.sum(repaid).cast("double") * F.sum(defaulted)
        ).alias("auc"),
    ]
    if threshold is not None:
        predicted = (F.col("score") > threshold).cast("int")
        agg_exprs += [
            sum_or_zero(
                F.when(
                    predicted == prediction, defaulted if label == DEFAULTED else repaid
                )
            ).alias(cell)
            for cell, (label, prediction) in _OUTCOMES.items()
        ]
    # Rows with a null score count toward neither class, but are kept so that their group appears in the result.
    is_scored = F.col(score_col).isNotNull()
    df = scored_df.select(
        *by,
        F.when(is_scored, F.col(LABEL)).alias(LABEL),
        F.coalesce(score_col, F.lit(0)).alias(score_col),
    )
    return roc_points(df, score_col, by).groupBy(*by).agg(*agg_exprs)


def roc_curve(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Compute the exact ROC curve, including the origin. ``fp`` and ``tp`` count rows scoring at least ``min_score``.

    Intermediate points with identical incoming and outgoing steps are dropped, since they do not change the curve.
    """
    is_first = "n_repaid = n_repaid_running AND n_defaulted = n_defaulted_running"
    is_redundant = "n_repaid <=> n_repaid_next AND n_defaulted <=> n_defaulted_next"
    vertices = roc_points(scored_df, score_col).filter(
        f"({is_first}) OR NOT ({is_redundant})"
    )
    point = "struct(n_repaid_running AS fp, n_defaulted_running AS tp, double(score) AS min_score)"
    origin = "struct(0L AS fp, 0L AS tp, double(NULL) AS min_score)"
    points = vertices.selectExpr(
        "*", f"inline(if({is_first}, array({origin}, {point}), array({point})))"
    )
    return points.select(
        "fp",
        "tp",
        "min_score",
        F.try_divide("fp", "n_repaid_total").alias("fpr"),
        F.try_divide("tp", "n_defaulted_total").alias("tpr"),
    )


def roc_summary(
    scored_df: DataFrame, score_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Summarize the ROC curve in 99 points, each with a ``cut`` exceeded by about ``level_pct`` percent of repaid rows.

    The cuts are approximate quantiles; ``fpr`` and ``tpr`` are exact for the cuts returned. The result is
    empty if either class is absent.
    """
    spark = scored_df.sparkSession
    schema = "level_pct int, cut double, fpr double, tpr double"
    scores = checkpointed(
        scored_df.select(LABEL, F.col(score_col).cast("double").alias("score")).dropna()
    )
    repaid_distribution = Distribution(scores.filter(F.col(LABEL) == REPAID), ["score"])
    n_repaid = repaid_distribution.count("score")
    if not n_repaid:
        return local_table(spark, [], schema)
    ranks = {level: n_repaid - 1 - level * n_repaid // 100 for level in range(1, 100)}
    quantiles = repaid_distribution.values_at({"score": ranks.values()}, rank_error)
    cuts = {level: quantiles["score", rank] for level, rank in ranks.items()}

    # Buckets are left-closed, so after negation, buckets 0 to i hold the scores strictly above the i-th cut.
    descending_cuts = sorted(set(cuts.values()), reverse=True)
    splits = [-float("inf"), *(0.0 - cut for cut in descending_cuts), float("inf")]
    negated = scores.withColumn("negated", 0.0 - F.col("score"))
    buckets = Bucketizer(
        splits=splits, inputCol="negated", outputCol="bucket"
    ).transform(negated)
    counts = buckets.groupBy("bucket").agg(*class_counts()).collect()
    n_defaulted = sum(row.n_defaulted for row in counts)
    if not n_defaulted:
        return local_table(spark, [], schema)

    def compute_fpr_tpr(cut: float) -> tuple[float, float]:
        above = [row for row in counts if row.bucket <= descending_cuts.index(cut)]
        return (
            sum(row.n_repaid for row in above) / n_repaid,
            sum(row.n_defaulted for row in above) / n_defaulted,
        )

    return local_table(
        spark,
        [(level, cut, *compute_fpr_tpr(cut)) for level, cut in cuts.items()],
        schema,
    )


def threshold_sweep(
    scored_df: DataFrame, probability_col: str, payoffs: PayoffMatrix = PayoffMatrix()
) -> DataFrame:
    """Evaluate rejecting above each threshold from 0% to 100% in 1% steps. ``is_best`` marks the highest gain.

    Each row is counted once, at the lowest threshold that approves it, and the counts are then accumulated.
    """
    p = F.col(probability_col)
    nearest_pct = F.rint(p * 100).cast("int")
    min_approval_pct = F.when(p > nearest_pct / 100, nearest_pct + 1).otherwise(
        nearest_pct
    )
    binned_df = scored_df.filter(p.isNotNull()).select(
        LABEL, min_approval_pct.alias("threshold_pct")
    )
    thresholds = scored_df.sparkSession.range(101, numPartitions=1).selectExpr(
        "int(id) AS threshold_pct"
    )
    counts = (
        union_all([binned_df, thresholds]).groupBy("threshold_pct").agg(*class_counts())
    )

    running_window = Window.orderBy("threshold_pct")
    global_window = Window.partitionBy()
    tn = F.sum("n_repaid").over(running_window)
    fn = F.sum("n_defaulted").over(running_window)
    fp = F.sum("n_repaid").over(global_window) - tn
    tp = F.sum("n_defaulted").over(global_window) - fn
    confusion_df = counts.select("threshold_pct", tn, fp, fn, tp).toDF(
        "threshold_pct", *CONFUSION_MATRIX_CELLS
    )
    rank_window = Window.orderBy(payoffs.gain().desc(), "threshold_pct")
    return confusion_df.select(
        "*",
        payoffs.gain().alias("gain"),
        payoffs.business_score().alias("business_score"),
        (F.row_number().over(rank_window) == 1).alias("is_best"),
    )
