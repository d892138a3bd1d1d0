"""DuckDB SQL equivalent of the majority-class baseline, the only model expressible in SQL."""

MAJORITY_BASELINE_SQL = """
SELECT sk_id_curr, (SELECT avg(target) > 0.5 FROM application_train)::INT AS prediction,
       (SELECT avg(target) > 0.5 FROM application_train)::DOUBLE AS p_default
FROM application_test
"""
