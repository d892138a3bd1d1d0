"""DuckDB SQL for comparing the decisions of the two stored models. AUC is computed by pairwise comparison."""

from creditloom.models.trees_sql import margins_sql
from creditloom.plans.features_sql import CORE_FEATURE_TABLE_SQL

DECISION_TRANSITIONS_SQL = f"""
WITH engineered AS MATERIALIZED ({CORE_FEATURE_TABLE_SQL}),
as_stored AS MATERIALIZED (FROM application_train UNION ALL BY NAME FROM application_test),
margins AS MATERIALIZED (
    SELECT sk_id_curr, earlier.target, earlier.margin AS old_margin, later.margin AS new_margin,
           if(earlier.margin > 0, 'refused', 'granted') AS old_decision,
           if(later.margin > 0, 'refused', 'granted') AS new_decision
    FROM ({margins_sql("as_stored", "basic")}) AS earlier
    JOIN ({margins_sql("engineered", "full")}) AS later USING (sk_id_curr)
),
aucs AS (
    SELECT avg(sign(bad.old_margin - good.old_margin) + 1) / 2 AS old_auc,
           avg(sign(bad.new_margin - good.new_margin) + 1) / 2 AS new_auc
    FROM margins AS bad, margins AS good WHERE bad.target = 1 AND good.target = 0
),
gains(decision, by_target) AS (VALUES ('granted', [1, -10]), ('refused', [-1, 0])),
transitions AS (
    SELECT earlier.decision AS old_decision, later.decision AS new_decision,
           count(*) FILTER (target = 0) AS n_repaid, count(*) FILTER (target = 1) AS n_defaulted,
           count(sk_id_curr) FILTER (target IS NULL) AS n_unlabelled,
           coalesce(sum(later.by_target[target + 1] - earlier.by_target[target + 1]), 0)::BIGINT AS gain_change
    FROM gains AS earlier CROSS JOIN gains AS later
    LEFT JOIN margins ON old_decision = earlier.decision AND new_decision = later.decision
    GROUP BY 1, 2
)
FROM transitions, aucs
"""
