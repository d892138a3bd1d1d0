"""DuckDB SQL for imputing and scaling the numeric application columns."""

from creditloom.plans.features_sql import NUMERIC_COLUMNS


def _build_preprocessing_sql(expr_template: str) -> str:
    """Apply a SQL template to each numeric column: ``{0}`` is the column, ``{1}`` its value in labelled rows only."""
    select_exprs = (
        f"({expr_template.format(name, f'if(labelled, {name}, NULL)')})::DOUBLE AS {name}"
        for name in NUMERIC_COLUMNS
    )
    return f"""
    SELECT sk_id_curr, labelled, {", ".join(select_exprs)}
    FROM (
        SELECT *, true AS labelled FROM application_train
        UNION ALL BY NAME SELECT *, false AS labelled FROM application_test
    )
    """


MEDIAN_IMPUTED_SQL = _build_preprocessing_sql(
    "if(count({1}) OVER () > 0, coalesce({0}, quantile_cont({1}, 0.5) OVER ()), NULL)"
)

MINMAX_SCALED_SQL = _build_preprocessing_sql(
    "({0} - min({1}) OVER ()) / coalesce(nullif(max({1}) OVER () - min({1}) OVER (), 0), 1)"
)
