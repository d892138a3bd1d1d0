"""DuckDB SQL reference implementations of the exploratory queries."""

from collections.abc import Mapping

from creditloom.columns import EXTERNAL_SCORE_COLUMNS, DEMOGRAPHIC_COLUMNS
from creditloom.plans.features_sql import NUMERIC_COLUMNS
from creditloom.sources.schemas import APPLICATION_SCHEMA, TEXT


def unpivot_sql(
    table: str, id_cols: str, feature_exprs: Mapping[str, str], value_type: str
) -> str:
    """Build SQL that unpivots the named expressions to long format: ``id_cols``, ``feature`` and ``value``."""
    return " UNION ALL ".join(
        f"SELECT {id_cols}, '{name}' AS feature, ({expr})::{value_type} AS value FROM {table}"
        for name, expr in feature_exprs.items()
    )


def densities_sql(feature_exprs: Mapping[str, str]) -> str:
    """Build SQL for each expression's exact per-class KDE, evaluating every kernel at every grid point."""
    return f"""
    WITH cells AS (FROM ({unpivot_sql("application_train", "target", feature_exprs, "DOUBLE")}) WHERE value IS NOT NULL),
    curves AS (
        SELECT feature, target, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
               min(value) AS low, max(value) AS high
        FROM cells GROUP BY ALL HAVING low < high
    ),
    points AS (
        SELECT *, low - 3 * bandwidth + (high - low + 6 * bandwidth) * point_no / 199 AS x
        FROM (SELECT *, unnest(range(200))::INT AS point_no FROM curves)
    )
    SELECT feature, target, point_no, x, bandwidth,
           avg(exp(-pow((x - value) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
    FROM points JOIN cells USING (feature, target) GROUP BY feature, target, point_no, x, bandwidth
    """


def identity_exprs(*columns: str) -> dict[str, str]:
    """Map each column name to itself, for use as a pass-through expression."""
    return {column: column for column in columns}


def _band_number_sql(expr: str, edges: str) -> str:
    return f"nullif(nullif(len(list_filter({edges}, lambda edge: edge < {expr})), 0), len({edges}))::INT"


def _pearson_sql(x: str, y: str) -> str:
    return f"""
    count(*) AS n_pairs, if(min({x}) < max({x}) AND min({y}) < max({y}), corr({x}, {y}), NULL) AS correlation
    FROM application_train WHERE {x} IS NOT NULL AND {y} IS NOT NULL
    """


_TEXT_COLUMNS = [field.name for field in APPLICATION_SCHEMA if field.dataType == TEXT]

VALUE_FREQUENCIES_SQL = f"""
SELECT feature AS column_name, value AS category, count(*) AS n_rows,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY feature) AS pct,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value)::INT AS rank_no
FROM ({unpivot_sql("application_train", "sk_id_curr", identity_exprs("target", *_TEXT_COLUMNS), "VARCHAR")})
WHERE value IS NOT NULL GROUP BY feature, value
"""

DEFAULT_RATE_BY_CATEGORY_SQL = f"""
SELECT feature, value AS category, count(*) FILTER (target = 0) AS n_repaid,
       count(*) FILTER (target = 1) AS n_defaulted, 100 * avg(target) AS default_pct,
       row_number() OVER (PARTITION BY feature ORDER BY avg(target) DESC, value)::INT AS rank_no
FROM ({unpivot_sql("application_train", "target", identity_exprs(*DEMOGRAPHIC_COLUMNS, "cnt_children"), "VARCHAR")})
WHERE value IS NOT NULL GROUP BY feature, value
"""

_AMOUNT_LABELS = """['0-100K', '100K-200K', '200k-300k', '300k-400k', '400k-500k', '500k-600k', '600k-700k',
                     '700k-800k', '800k-900k', '900k-1M', '1M Above']"""
# Maps each binned feature to its (bin number expression, bin labels).
_BANDS = {
    "age_group": (
        _band_number_sql("floor(days_birth / -365)", "[0, 20, 30, 40, 50, 100]"),
        "['0-20', '20-30', '30-40', '40-50', '50 above']",
    ),
    "employment_year": (
        _band_number_sql(
            "floor(days_employed / -365)", "[0, 5, 10, 20, 30, 40, 50, 60, 150]"
        ),
        "['0-5', '5-10', '10-20', '20-30', '30-40', '40-50', '50-60', '60 above']",
    ),
    "amt_credit_range": (
        _band_number_sql("amt_credit", "range(0, 1000001, 100000) || [10000000]"),
        _AMOUNT_LABELS,
    ),
    "amt_income_range": (
        _band_number_sql("amt_income_total", "range(0, 1100001, 100000)"),
        _AMOUNT_LABELS,
    ),
}

BANDED_APPLICATIONS_SQL = f"""
SELECT sk_id_curr, days_birth / -365 AS age_exact, floor(age_exact)::BIGINT AS age,
       floor(days_employed / -365)::BIGINT AS years_employed,
       {", ".join(f"{labels}[{bin_expr}] AS {name}" for name, (bin_expr, labels) in _BANDS.items())}
FROM application_train
"""

DEFAULT_RATE_BY_BAND_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, band_no::INT AS band_no, count(target) AS n_rows,
           count(*) FILTER (target = 1) AS n_defaulted,
           100 * count(target) / nullif(sum(count(target)) OVER (), 0) AS share_pct, 100 * avg(target) AS default_pct
    FROM generate_series(1, len({labels})) AS bands(band_no)
    LEFT JOIN (SELECT target, {bin_expr} AS band_no FROM application_train) USING (band_no) GROUP BY band_no
    """ for name, (bin_expr, labels) in _BANDS.items())

DEFAULT_RATE_BY_LATENESS_SQL = f"""
WITH lateness AS (
    SELECT sk_id_curr, avg(if(days_entry_payment > days_instalment, days_entry_payment - days_instalment, 0)) AS late
    FROM installments_payments GROUP BY 1
),
banded AS (
    SELECT target, {_band_number_sql("late", "[-1, 2, 4, 6, 100]")} AS band_no
    FROM application_train JOIN lateness USING (sk_id_curr)
)
SELECT band_no::INT AS band_no, count(target) AS n_applicants, count(*) FILTER (target = 1) AS n_defaulted,
       100 * avg(target) AS default_pct
FROM generate_series(1, 4) AS bands(band_no) LEFT JOIN banded USING (band_no) GROUP BY band_no
"""

CLASS_DENSITY_SQL = densities_sql(
    {"days_birth": "days_birth / -365", "days_employed": "floor(days_employed / 365)"}
    | identity_exprs("amt_credit", *EXTERNAL_SCORE_COLUMNS)
)

TARGET_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{column}' AS feature, {_pearson_sql(column, 'target')}"
    for column in NUMERIC_COLUMNS
)

TOP_CORRELATIONS_SQL = " UNION ALL ".join(f"""
    SELECT '{side}' AS side, row_number() OVER (ORDER BY correlation {direction}, feature)::INT AS rank_no,
           feature, correlation
    FROM ({TARGET_CORRELATION_SQL}) WHERE correlation IS NOT NULL QUALIFY rank_no <= 15
    """ for side, direction in (("highest", "DESC"), ("lowest", "ASC")))

_CORRELATED_COLUMNS = ("target", *EXTERNAL_SCORE_COLUMNS, "days_birth")

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {_pearson_sql(a, b)}"
    for a in _CORRELATED_COLUMNS
    for b in _CORRELATED_COLUMNS
)
