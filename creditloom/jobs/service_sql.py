"""DuckDB SQL that compares decisions before and after upserting a batch of changed applications."""

from creditloom.jobs.ingestion_sql import PARSED_LINES_SQL
from creditloom.jobs.scoring_sql import PORTFOLIO_DECISIONS_SQL

CHANGED_DECISIONS_SQL = f"""
WITH changed AS MATERIALIZED (
    SELECT * EXCLUDE (exported_at) FROM (
        SELECT * FROM application_test
        UNION ALL BY NAME
        SELECT * EXCLUDE (file_name, fault)
        FROM ({PARSED_LINES_SQL}) JOIN (SELECT DISTINCT line_id, exported_at FROM application_lines) USING (line_id)
        WHERE fault IS NULL AND sk_id_curr NOT IN (SELECT sk_id_curr FROM application_train)
    )
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY exported_at DESC NULLS LAST, line_id DESC) = 1
),
earlier AS ({PORTFOLIO_DECISIONS_SQL}),
later AS (WITH application_test AS (SELECT * EXCLUDE (line_id) FROM changed) FROM ({PORTFOLIO_DECISIONS_SQL}))
SELECT sk_id_curr, line_id, earlier.p_default AS old_p_default, earlier.decision AS old_decision,
       later.p_default, later.decision,
       CASE WHEN earlier.decision IS NULL THEN 'new' WHEN later.decision IS NULL THEN 'removed'
            WHEN earlier.decision <> later.decision THEN 'flipped' ELSE 'same' END AS outcome
FROM earlier FULL JOIN later USING (sk_id_curr) JOIN changed USING (sk_id_curr)
"""
