"""DuckDB SQL equivalents of the non-random sampling queries."""

STRATIFIED_FOLDS_SQL = """
SELECT sk_id_curr, target,
       (5 * (row_number() OVER (class ORDER BY sk_id_curr) - 1) // count(*) OVER class)::INT AS fold
FROM application_train WINDOW class AS (PARTITION BY target)
"""

BALANCED_WEIGHTS_SQL = """
SELECT sk_id_curr, target, count(*) OVER () / (2 * count(*) OVER (PARTITION BY target)) AS weight
FROM application_train
"""
