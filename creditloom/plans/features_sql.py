"""DuckDB SQL reference implementations of the feature queries."""

from creditloom.sources.schemas import APPLICATION_SCHEMA, SOURCE_SCHEMAS, TEXT

_STATISTICS = {
    "min": "min({})",
    "max": "max({})",
    "mean": "nullif(avg({}), 'NaN')",
    "sum": "nullif(coalesce(sum({}), 0), 'NaN')",
    "whole_sum": "coalesce(sum({}), 0)::BIGINT",
    "var": "if(bool_or(isinf({0})), NULL, var_samp({0}) FILTER (isfinite({0})))",
    "size": "count(*)",
    "nunique": "count(DISTINCT {})",
}


def _statistics_sql(prefix: str, agg_spec: dict[str, str]) -> str:
    """Build aggregate expressions from ``agg_spec``, which maps statistics to columns (both whitespace-separated)."""
    return ", ".join(
        f"{_STATISTICS[stat].format(column)} AS {prefix}_{column}_{stat.removeprefix('whole_')}"
        for stats, columns in agg_spec.items()
        for column in columns.split()
        for stat in stats.split()
    )


def _segmented_aggregates_sql(
    source_query: str, agg_spec: dict[str, str], segment_filters: dict[str, str]
) -> str:
    base_subquery, *other_subqueries = (
        f"(SELECT sk_id_curr, {_statistics_sql(prefix, agg_spec)} FROM history WHERE {condition} GROUP BY 1)"
        for prefix, condition in segment_filters.items()
    )
    joins = " ".join(
        f"LEFT JOIN {subquery} USING (sk_id_curr)" for subquery in other_subqueries
    )
    return f"WITH history AS ({source_query} WHERE sk_id_curr IS NOT NULL) SELECT * FROM {base_subquery} {joins}"


def _aggregates_with_count_sql(
    source: str, prefix: str, agg_spec: dict[str, str]
) -> str:
    return f"""
    SELECT sk_id_curr, {_statistics_sql(prefix, agg_spec)}, count(*) AS {prefix}_count
    FROM {source} WHERE sk_id_curr IS NOT NULL GROUP BY 1
    """


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"if({denominator} = 0, nullif(sign({numerator}), 0) * 'inf'::DOUBLE, {numerator} / nullif({denominator}, 0))"


def _text_columns(table: str) -> list[str]:
    return [field.name for field in SOURCE_SCHEMAS[table] if field.dataType == TEXT]


def _ordinal_code_sql(column: str) -> str:
    return f"""coalesce((
        SELECT code FROM (
            SELECT {column} AS value, row_number() OVER (ORDER BY min(appearance)) - 1 AS code
            FROM usable WHERE {column} IS NOT NULL GROUP BY 1
        ) WHERE value = usable.{column}
    ), -1)::INT AS {column}"""


NUMERIC_COLUMNS = [
    field.name for field in APPLICATION_SCHEMA[1:] if field.dataType != TEXT
]
_ORDINAL_COLUMNS = ("code_gender", "flag_own_car", "flag_own_realty")
_ONE_HOT_COLUMNS = [
    column
    for column in _text_columns("application_test")
    if column not in _ORDINAL_COLUMNS
]

_USABLE_CTE = """usable AS (
    SELECT *, row_number() OVER (ORDER BY target IS NULL, sk_id_curr) AS appearance
    FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)
    WHERE code_gender IS DISTINCT FROM 'XNA'
)"""

APPLICATION_FEATURES_SQL = f"""
WITH {_USABLE_CTE}
SELECT sk_id_curr, target, {", ".join(map(_ordinal_code_sql, _ORDINAL_COLUMNS))},
       {", ".join(column for column in NUMERIC_COLUMNS if column != "days_employed")},
       nullif(days_employed, 365243) AS days_employed,
       {_ratio_sql("nullif(days_employed, 365243)", "days_birth")} AS days_employed_perc,
       {_ratio_sql("amt_income_total", "amt_credit")} AS income_credit_perc,
       {_ratio_sql("amt_income_total", "cnt_fam_members")} AS income_per_person,
       {_ratio_sql("amt_annuity", "amt_income_total")} AS annuity_income_perc,
       {_ratio_sql("amt_annuity", "amt_credit")} AS payment_rate
FROM usable
"""

ONE_HOT_APPLICATIONS_SQL = f"""
WITH {_USABLE_CTE},
cells AS (
    SELECT sk_id_curr, name, list_position({_ONE_HOT_COLUMNS}, name) AS place, value
    FROM usable UNPIVOT INCLUDE NULLS (value FOR name IN ({", ".join(_ONE_HOT_COLUMNS)}))
),
entries AS (SELECT DISTINCT name, value AS entry FROM cells WHERE value IS NOT NULL)
SELECT sk_id_curr, list((value IS NOT DISTINCT FROM entry)::INT ORDER BY place, entry) AS indicators,
       coalesce(list(name || '_' || entry ORDER BY place) FILTER (value = entry), []) AS set_names
FROM cells JOIN entries USING (name) GROUP BY 1
"""

BUREAU_FEATURES_SQL = _segmented_aggregates_sql(
    """SELECT * FROM bureau LEFT JOIN (
        SELECT sk_id_bureau, min(months_balance) AS months_balance_min,
               max(months_balance) AS months_balance_max, count(*) AS months_balance_size
        FROM bureau_balance GROUP BY 1
    ) USING (sk_id_bureau)""",
    {
        "min max mean var": "days_credit",
        "min max mean": "days_credit_enddate",
        "max mean sum": "amt_credit_sum amt_credit_sum_debt",
        "max mean": "credit_day_overdue amt_annuity",
        "mean sum": "amt_credit_sum_limit",
        "mean whole_sum": "months_balance_size",
        "mean": "days_credit_update amt_credit_max_overdue amt_credit_sum_overdue",
        "whole_sum": "cnt_credit_prolong",
        "min": "months_balance_min",
        "max": "months_balance_max",
    },
    {
        "buro": "true",
        "active": "credit_active = 'Active'",
        "closed": "credit_active = 'Closed'",
    },
)

_APP_CREDIT_PERC_SQL = (
    f"{_ratio_sql('amt_application', 'amt_credit')} AS app_credit_perc"
)

CLEAN_PREVIOUS_APPLICATIONS_SQL = f"""
SELECT sk_id_prev, sk_id_curr, nullif(COLUMNS('^days_(first|last|termination).*'), 365243) AS '\\0',
       {_APP_CREDIT_PERC_SQL}, if(isfinite(app_credit_perc), app_credit_perc, NULL) AS app_credit_perc_finite
FROM previous_application
"""

PREVIOUS_APPLICATION_FEATURES_SQL = _segmented_aggregates_sql(
    f"SELECT *, {_APP_CREDIT_PERC_SQL} FROM previous_application",
    {
        "min max mean": """amt_annuity amt_application amt_credit amt_down_payment amt_goods_price
                           hour_appr_process_start rate_down_payment days_decision""",
        "min max mean var": "app_credit_perc",
        "mean sum": "cnt_payment",
    },
    {
        "prev": "true",
        "approved": "name_contract_status = 'Approved'",
        "refused": "name_contract_status = 'Refused'",
    },
)

POS_CASH_FEATURES_SQL = _aggregates_with_count_sql(
    "pos_cash_balance",
    "pos",
    {"max mean size": "months_balance", "max mean": "sk_dpd sk_dpd_def"},
)

_PAYMENT_GAP_EXPRS = f"""
    {_ratio_sql("amt_payment", "amt_instalment")} AS payment_perc, amt_instalment - amt_payment AS payment_diff,
    if(days_entry_payment > days_instalment, days_entry_payment - days_instalment, 0) AS dpd,
    if(days_entry_payment < days_instalment, days_instalment - days_entry_payment, 0) AS dbd
"""

PAYMENT_GAPS_SQL = f"SELECT sk_id_curr, sk_id_prev, num_instalment_number, {_PAYMENT_GAP_EXPRS} FROM installments_payments"

INSTALLMENT_FEATURES_SQL = _aggregates_with_count_sql(
    f"(SELECT *, {_PAYMENT_GAP_EXPRS} FROM installments_payments)",
    "instal",
    {
        "nunique": "num_instalment_version",
        "max mean whole_sum": "dpd dbd days_entry_payment",
        "max mean sum var": "payment_perc payment_diff",
        "max mean sum": "amt_instalment",
        "min max mean sum": "amt_payment",
    },
)

CREDIT_CARD_FEATURES_SQL = _aggregates_with_count_sql(
    "credit_card_balance",
    "cc",
    {
        "min max mean whole_sum var": "months_balance cnt_drawings_current sk_dpd sk_dpd_def",
        "min max mean sum var": """amt_balance amt_credit_limit_actual amt_drawings_current
                                   amt_drawings_atm_current amt_inst_min_regularity amt_payment_current""",
    },
)

CORE_FEATURE_TABLE_SQL = f"""
SELECT * FROM ({APPLICATION_FEATURES_SQL})
LEFT JOIN ({BUREAU_FEATURES_SQL}) USING (sk_id_curr)
LEFT JOIN ({PREVIOUS_APPLICATION_FEATURES_SQL}) USING (sk_id_curr)
LEFT JOIN ({POS_CASH_FEATURES_SQL}) USING (sk_id_curr)
LEFT JOIN ({INSTALLMENT_FEATURES_SQL}) USING (sk_id_curr)
LEFT JOIN ({CREDIT_CARD_FEATURES_SQL}) USING (sk_id_curr)
"""

FEATURE_SCREEN_SQL = f"""
WITH cells AS (
    SELECT *, if(isfinite(value), value, NULL) AS x
    FROM (SELECT COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE FROM ({CORE_FEATURE_TABLE_SQL}) WHERE target IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (target))))
)
SELECT feature, count(*) - count(value) AS n_missing, count(value) - count(x) AS n_infinite, count(x) AS n_finite,
       if(min(x) < max(x), nullif(corr(x, target), 'NaN'), NULL) AS correlation
FROM cells GROUP BY 1
"""

HISTORY_CATEGORY_SHARES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, sk_id_curr, '{column}' AS column_name, coalesce({column}, 'nan') AS category,
           {column} IS NULL AS is_missing, count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr) AS share
    FROM {table} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr, {column}
    """
    for table in ("bureau", "previous_application", "pos_cash_balance")
    for column in _text_columns(table)
)

BUREAU_STATUS_SHARES_SQL = """
WITH months AS (SELECT *, unnest((SELECT list(DISTINCT status) FROM bureau_balance)) AS entry FROM bureau_balance),
credits AS (
    SELECT sk_id_bureau, entry, avg((status IS NOT DISTINCT FROM entry)::INT) AS fraction FROM months GROUP BY ALL
)
SELECT sk_id_curr, coalesce(entry, 'nan') AS category, entry IS NULL AS is_missing, avg(fraction) AS share
FROM bureau JOIN credits USING (sk_id_bureau) WHERE sk_id_curr IS NOT NULL GROUP BY ALL HAVING share > 0
"""

CREDIT_CARD_STATUS_FEATURES_SQL = """
WITH entries AS (SELECT name_contract_status AS entry FROM credit_card_balance UNION SELECT NULL),
months AS (SELECT *, unnest((SELECT list(entry) FROM entries)) AS entry FROM credit_card_balance),
indicators AS (SELECT *, (name_contract_status IS NOT DISTINCT FROM entry)::INT AS x FROM months)
SELECT sk_id_curr, coalesce(entry, 'nan') AS category, entry IS NULL AS is_missing, min(x) AS indicator_min,
       max(x) AS indicator_max, avg(x) AS indicator_mean, sum(x)::BIGINT AS indicator_sum,
       var_samp(x) AS indicator_var
FROM indicators WHERE sk_id_curr IS NOT NULL GROUP BY ALL
"""

_VOCABULARY_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS category, count(*) AS n_rows"
    f" FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"
    for table in SOURCE_SCHEMAS
    for column in _text_columns(table)
)

CLEAN_FEATURE_NAMES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY table_name, clean_name) > 1 AS clashes
FROM (
    SELECT *, regexp_replace(
        upper(replace(translate(column_name || '_' || category, ' -', '__'), '_/_', '_')), '[^A-Z0-9_]', '', 'g'
    ) AS clean_name
    FROM ({_VOCABULARY_SQL})
)
"""
