"""DuckDB SQL reference implementations of the client queries used by loan advisers."""

from creditloom.columns import EXTERNAL_SCORE_COLUMNS, DEMOGRAPHIC_COLUMNS
from creditloom.plans.exploration_sql import (
    DEFAULT_RATE_BY_CATEGORY_SQL,
    identity_exprs,
    unpivot_sql,
    densities_sql,
)

_NUMERIC_EXPRS = identity_exprs(
    "cnt_children",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    *EXTERNAL_SCORE_COLUMNS,
)
_YEAR_EXPRS = {
    "days_birth": "days_birth / -365",
    "days_employed": "nullif(days_employed, 365243) / -365",
}
_ROUNDED_YEAR_EXPRS = {
    "age": f"round({_YEAR_EXPRS['days_birth']})",
    "years_employed": f"round({_YEAR_EXPRS['days_employed']})",
}
_CATEGORY_CELLS_SQL = unpivot_sql(
    "application_test", "sk_id_curr", identity_exprs(*DEMOGRAPHIC_COLUMNS), "VARCHAR"
)

REQUESTED_CLIENTS_SQL = """
SELECT *, sk_id_curr IN (SELECT sk_id_curr FROM application_test) AS known
FROM (SELECT sk_id_curr, count(DISTINCT request_id) AS n_requests FROM score_requests GROUP BY 1)
LEFT JOIN application_test USING (sk_id_curr) WHERE sk_id_curr IS NOT NULL
"""

CLIENT_PROFILE_SQL = f"""
SELECT *, attribute IN ('code_gender', 'age', 'name_family_status', 'cnt_children', 'amt_income_total', 'amt_credit')
          AS shown_by_default
FROM (
    FROM ({_CATEGORY_CELLS_SQL}) AS t(sk_id_curr, attribute, text_value)
    UNION ALL BY NAME
    FROM ({unpivot_sql("application_test", "sk_id_curr", _NUMERIC_EXPRS | _ROUNDED_YEAR_EXPRS, "DOUBLE")})
        AS t(sk_id_curr, attribute, number_value)
)
"""


def _interpolate_density_sql(label: int) -> str:
    return f"""
    CASE WHEN value IS NOT NULL AND feature IN (SELECT feature FROM steps WHERE target = {label}) THEN coalesce((
        SELECT max(density + (next_density - density) * (value - x) / (next_x - x))
        FROM steps WHERE target = {label} AND steps.feature = clients.feature AND value BETWEEN x AND next_x
    ), 0) END
    """


NUMERIC_COMPARISON_SQL = f"""
WITH steps AS MATERIALIZED (
    SELECT *, lead(x) OVER curve AS next_x, lead(density) OVER curve AS next_density
    FROM ({densities_sql(_YEAR_EXPRS | _NUMERIC_EXPRS)}) WINDOW curve AS (PARTITION BY feature, target ORDER BY point_no)
)
SELECT sk_id_curr, feature, value AS client_value, value IS NOT NULL AS comparable,
       {_interpolate_density_sql(0)} AS density_repaid, {_interpolate_density_sql(1)} AS density_defaulted
FROM ({unpivot_sql("application_test", "sk_id_curr", _YEAR_EXPRS | _NUMERIC_EXPRS, "DOUBLE")}) AS clients
"""

CATEGORICAL_COMPARISON_SQL = f"""
SELECT * EXCLUDE (rank_no), rank_no IS NOT NULL AS comparable, rank_no - 1 AS place
FROM ({_CATEGORY_CELLS_SQL}) AS clients(sk_id_curr, feature, category)
LEFT JOIN ({DEFAULT_RATE_BY_CATEGORY_SQL}) USING (feature, category)
"""
