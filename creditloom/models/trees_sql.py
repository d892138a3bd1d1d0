"""DuckDB SQL for scoring with a stored tree model."""

_GOES_LEFT = "if(isfinite(value), value <= threshold, missing_left)"


def _nodes_and_cells_ctes(table: str, model: str, key: str) -> str:
    return f"""
    nodes AS (
        SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
        FROM model_trees WHERE model_name = '{model}'
    ),
    cells AS (
        SELECT row_key, feature, TRY_CAST(value AS DOUBLE) AS value
        FROM (SELECT {key} AS row_key, COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_key))))
        WHERE feature IN (SELECT feature FROM nodes)
    )"""


def margins_sql(table: str, model: str, key: str = "sk_id_curr") -> str:
    """Build a query that adds ``margin`` to each row of ``table`` by traversing every tree with a recursive CTE."""
    return f"""
    WITH RECURSIVE {_nodes_and_cells_ctes(table, model, key)},
    walk(row_key, tree_id, node) AS (
        SELECT {key}, unnest((SELECT list(tree_id) FROM nodes WHERE node = 0)), 0 FROM {table}
        UNION ALL
        SELECT row_key, tree_id, if({_GOES_LEFT}, left_child, right_child)
        FROM walk JOIN nodes USING (tree_id, node) JOIN cells USING (row_key, feature)
    )
    SELECT * FROM {table}
    JOIN (
        SELECT row_key AS {key}, sum(leaf_value) AS margin FROM walk JOIN nodes USING (tree_id, node) GROUP BY 1
    ) USING ({key})
    """
