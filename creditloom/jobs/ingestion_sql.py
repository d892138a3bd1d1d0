"""DuckDB SQL for parsing raw application lines."""

from creditloom.sources.schemas import APPLICATION_SCHEMA, DOUBLE, LONG, TEXT

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'
_CAST_TEMPLATES = {
    TEXT: "{0}",
    LONG: "if(regexp_full_match({0}, '[+-]?[0-9]+'), TRY_CAST({0} AS BIGINT), NULL)",
    DOUBLE: """if(regexp_full_match({0}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(TRY_CAST({0} AS DOUBLE)), TRY_CAST({0} AS DOUBLE), NULL)""",
}
_RAW_FIELD_EXPRS = {
    field.name: f"texts[{position}]"
    for position, field in enumerate(APPLICATION_SCHEMA, start=1)
}
_TYPED_FIELD_EXPRS = {
    field.name: _CAST_TEMPLATES[field.dataType].format(_RAW_FIELD_EXPRS[field.name])
    for field in APPLICATION_SCHEMA
}

PARSED_LINES_SQL = f"""
SELECT line_id, file_name, fault, {", ".join(f"if(fault IS NULL, {_TYPED_FIELD_EXPRS[name]}, NULL) AS {name}" for name in _TYPED_FIELD_EXPRS)}
FROM (
    SELECT *, CASE
        WHEN line_text IS NULL OR NOT regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN}){{37}}') THEN 'field_count'
        WHEN texts[1] IS NULL THEN 'missing_id'
        WHEN {" OR ".join(f"({_RAW_FIELD_EXPRS[name]} IS NOT NULL AND {_TYPED_FIELD_EXPRS[name]} IS NULL)" for name in _TYPED_FIELD_EXPRS)}
            THEN 'bad_number'
    END AS fault
    FROM (
        SELECT DISTINCT *, list_transform(
            regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1),
            lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        ) AS texts
        FROM application_lines
    )
    WHERE lower(texts[1]) IS DISTINCT FROM 'sk_id_curr'
)
"""
