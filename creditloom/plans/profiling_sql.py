"""DuckDB SQL equivalents of the profiling queries."""

from creditloom.plans.profiling import KEY_RELATIONSHIPS, KEY_NUMERIC_COLUMNS
from creditloom.sources.schemas import SOURCE_SCHEMAS

SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, {ordinal} AS ordinal,"
    f" '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows, count({field.name}) AS n_values"
    f" FROM {table}"
    for table, schema in SOURCE_SCHEMAS.items()
    for ordinal, field in enumerate(schema)
)

MISSING_PROFILE_SQL = f"""
SELECT table_name, column_name, n_rows - n_values AS n_missing, 100 * n_missing / n_rows AS missing_pct,
       row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, column_name)::INT AS rank_no
FROM ({SCHEMA_PROFILE_SQL}) WHERE n_values < n_rows
"""

_DISTINCT_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM {table})"
    for table in SOURCE_SCHEMAS
)

SOURCE_SUMMARY_SQL = f"""
SELECT *, round_even(100 * n_missing / nullif(n_rows * n_columns, 0), 2) AS missing_pct,
       round_even(100 * n_repeated / nullif(n_rows * n_columns, 0), 2) AS duplicate_cell_pct,
       round_even(100 * n_repeated / nullif(n_rows, 0), 2) AS duplicate_row_pct
FROM (
    SELECT table_name, n_rows, count(*) AS n_columns, sum(n_rows - n_values)::BIGINT AS n_missing,
           n_rows - n_distinct AS n_repeated
    FROM ({SCHEMA_PROFILE_SQL}) JOIN ({_DISTINCT_ROW_COUNTS_SQL}) USING (table_name) GROUP BY ALL
)
"""

PREVIEW_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY {", ".join(SOURCE_SCHEMAS["installments_payments"].names)})::INT AS ordinal, *
FROM installments_payments QUALIFY ordinal <= 5
"""

_KEY_NUMERIC_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::DOUBLE AS x FROM {table}"
    f" UNION ALL SELECT '{table}', '{column}', NULL"
    for table, columns in KEY_NUMERIC_COLUMNS.items()
    for column in columns
)

NUMERIC_SUMMARY_SQL = f"""
SELECT table_name, column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM ({_KEY_NUMERIC_VALUES_SQL}) GROUP BY ALL
"""

OUTLIER_PROFILE_SQL = f"""
SELECT table_name, column_name, q1, q3,
       least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
       count(*) FILTER (x < q1 - 1.5 * (q3 - q1)) AS n_below, count(*) FILTER (x > q3 + 1.5 * (q3 - q1)) AS n_above
FROM ({_KEY_NUMERIC_VALUES_SQL}) JOIN ({NUMERIC_SUMMARY_SQL}) USING (table_name, column_name)
GROUP BY table_name, column_name, q1, q3
"""


def _build_integrity_check_sql(child: str, key: str, parents: tuple[str, ...]) -> str:
    parent_keys_sql = " UNION ".join(
        f"SELECT {key} FROM {parent}" for parent in parents
    )
    return f"""
    SELECT '{child}' AS child_table, '{key}' AS key_column, count(*) AS n_rows,
           count(*) - count({key}) AS n_null_keys, count({key}) FILTER ({key} NOT IN ({parent_keys_sql})) AS n_orphan_rows,
           (SELECT count(*) FROM (({parent_keys_sql}) EXCEPT SELECT {key} FROM {child})) AS n_childless_parents,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({key}) AS n FROM {child} GROUP BY {key}))
               AS max_rows_per_key
    FROM {child}
    """


REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    _build_integrity_check_sql(child, key, parents)
    for key, (parents, children) in KEY_RELATIONSHIPS.items()
    for child in children
)
