"""DuckDB SQL reference implementations of the evaluation queries. AUC uses the rank sum of the defaulted rows."""

from creditloom.columns import EXTERNAL_SCORE_COLUMNS, DEMOGRAPHIC_COLUMNS
from creditloom.models.trees_sql import margins_sql
from creditloom.plans.features_sql import CORE_FEATURE_TABLE_SQL
from creditloom.plans.exploration_sql import identity_exprs, unpivot_sql

_SCORED_CTE = f"scored AS MATERIALIZED ({margins_sql('application_train', 'basic')})"
_CLASS_COUNTS_SQL = "count(*) FILTER (target = 0) AS n_repaid, count(*) FILTER (target = 1) AS n_defaulted"
_AUC_SQL = "(sum(mid_rank * target) - n_defaulted * (n_defaulted + 1) / 2) / nullif(n_repaid * n_defaulted, 0) AS auc"
_CONFUSION_COUNTS_SQL = """
    count(*) FILTER (target = 0 AND NOT refused) AS tn, count(*) FILTER (target = 0 AND refused) AS fp,
    count(*) FILTER (target = 1 AND NOT refused) AS fn, count(*) FILTER (target = 1 AND refused) AS tp,
    tn - fp - 10 * fn AS gain, (tp - fp / 5) / nullif(tp + fn, 0) AS business_score
"""


def _mid_rank_sql(partition_by: str, score_col: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {score_col})"
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY {score_col}) + ({tie_count} - 1) / 2 AS mid_rank"


CONFUSION_MATRIX_SQL = f"""
WITH {_SCORED_CTE}
SELECT target, prediction, cell, count(margin) AS n_rows, 100 * count(margin) / sum(count(margin)) OVER () AS pct
FROM (VALUES (0, 0, 'TN'), (0, 1, 'FP'), (1, 0, 'FN'), (1, 1, 'TP')) AS cells(target, prediction, cell)
LEFT JOIN (SELECT *, (margin > 0)::INT AS prediction FROM scored) USING (target, prediction)
GROUP BY target, prediction, cell
"""

ROC_CURVE_SQL = f"""
WITH {_SCORED_CTE},
points AS (
    SELECT sum(n_repaid) OVER falling::BIGINT AS fp, sum(n_defaulted) OVER falling::BIGINT AS tp, margin AS min_margin
    FROM (SELECT margin, {_CLASS_COUNTS_SQL} FROM scored GROUP BY 1)
    WINDOW falling AS (ORDER BY margin DESC)
    QUALIFY row_number() OVER falling = 1
         OR lead([n_repaid, n_defaulted]) OVER falling IS DISTINCT FROM [n_repaid, n_defaulted]
    UNION ALL SELECT 0, 0, NULL
)
SELECT *, fp / nullif(max(fp) OVER (), 0) AS fpr, tp / nullif(max(tp) OVER (), 0) AS tpr FROM points
"""

_RISK_SCORES_SQL = unpivot_sql(
    "scored",
    "target",
    {"model": "margin"} | {name: f"-{name}" for name in EXTERNAL_SCORE_COLUMNS},
    "DOUBLE",
)

ROC_AUC_SQL = f"""
WITH {_SCORED_CTE}
SELECT feature AS scorer, {_CLASS_COUNTS_SQL}, {_AUC_SQL}
FROM (SELECT feature, if(value IS NULL, NULL, target) AS target, {_mid_rank_sql("feature", "value")} FROM ({_RISK_SCORES_SQL}))
GROUP BY 1
"""

BUSINESS_SCORE_SQL = f"""
WITH {_SCORED_CTE}
SELECT feature AS policy, {_CONFUSION_COUNTS_SQL}, round_even(coalesce(5 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0), 3) AS f2
FROM (
    {unpivot_sql("scored", "target", {"model": "margin > 0", "grant_all": "false", "refuse_all": "true"}, "BOOLEAN")}
) AS decisions(target, feature, refused)
GROUP BY 1
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {_SCORED_CTE},
decisions AS (
    SELECT *, 1 / (1 + exp(-margin)) > threshold_pct / 100 AS refused
    FROM (SELECT target, margin, unnest(range(101))::INT AS threshold_pct FROM scored)
)
SELECT *, row_number() OVER (ORDER BY gain DESC, threshold_pct) = 1 AS is_best
FROM (SELECT threshold_pct, {_CONFUSION_COUNTS_SQL} FROM decisions GROUP BY 1)
"""

METRICS_BY_SEGMENT_SQL = f"""
WITH {_SCORED_CTE}
SELECT feature, value AS category, {_CLASS_COUNTS_SQL}, count(*) FILTER (target = 0 AND margin > 0) AS fp,
       count(*) FILTER (target = 1 AND margin > 0) AS tp, (tp - fp / 5) / nullif(n_defaulted, 0) AS business_score,
       {_AUC_SQL}
FROM (
    SELECT *, {_mid_rank_sql("feature, value", "margin")}
    FROM ({unpivot_sql("scored", "target, margin", identity_exprs(*DEMOGRAPHIC_COLUMNS), "VARCHAR")})
)
WHERE value IS NOT NULL GROUP BY 1, 2
"""

POPULATION_STABILITY_SQL = f"""
WITH population AS MATERIALIZED ({CORE_FEATURE_TABLE_SQL}),
measured AS MATERIALIZED (
    SELECT is_labelled, feature, if(isfinite(value), value, NULL) AS value
    FROM (SELECT target IS NOT NULL AS is_labelled, COLUMNS(*)::DOUBLE FROM ({margins_sql("population", "full")}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (is_labelled))))
    WHERE feature = 'margin' OR feature IN (SELECT unnest(nodes).feature FROM model_trees WHERE model_name = 'full')
),
ordered AS (
    SELECT feature, list(value ORDER BY value) AS known FROM measured WHERE is_labelled AND value IS NOT NULL GROUP BY 1
),
deciles AS (SELECT feature, [known[(k * len(known) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM ordered),
binned AS (
    SELECT *, len([edge FOR edge IN edges IF value - edge > 1e-9 * greatest(1, abs(value), abs(edge))]) AS n_below
    FROM measured LEFT JOIN deciles USING (feature)
),
shares AS (
    SELECT feature, if(value IS NULL, 0, 1 + coalesce(n_below, 0))::INT AS bin_no,
           count(*) FILTER (is_labelled) AS n_labelled, count(*) FILTER (NOT is_labelled) AS n_unlabelled,
           n_labelled / nullif(sum(n_labelled) OVER (PARTITION BY feature), 0) AS a,
           n_unlabelled / nullif(sum(n_unlabelled) OVER (PARTITION BY feature), 0) AS b
    FROM binned GROUP BY 1, 2
)
SELECT * EXCLUDE (a, b),
       if(a + b IS NULL, NULL, (greatest(b, 1e-4) - greatest(a, 1e-4)) * ln(greatest(b, 1e-4) / greatest(a, 1e-4)))
           AS psi_part,
       sum(psi_part) OVER (PARTITION BY feature) AS psi
FROM shares
"""
