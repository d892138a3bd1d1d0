"""DuckDB SQL for scoring the unlabelled portfolio."""

from creditloom.models.trees_sql import margins_sql
from creditloom.plans.features_sql import CORE_FEATURE_TABLE_SQL

PORTFOLIO_DECISIONS_SQL = f"""
WITH portfolio AS MATERIALIZED (SELECT * FROM ({CORE_FEATURE_TABLE_SQL}) WHERE target IS NULL)
SELECT sk_id_curr, margin, 1 / (1 + exp(-margin)) AS p_default, (p_default > 0.5)::INT AS prediction,
       if(prediction = 1, 'refused', 'granted') AS decision, round_even(100 * p_default, 2) AS risk_pct,
       ['0-25', '25-50', '50-75', '75-100', '75-100'][floor(risk_pct / 25)::INT + 1] AS risk_band
FROM ({margins_sql("portfolio", "full")})
"""
