"""DuckDB reference SQL for the feed queries. Tests compare the Spark output against it."""

from tabwright.plans.survival.sql import ALL_PASSENGERS_SQL

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_TYPE_PATTERNS = {
    "INT": "-?[0-9]+",
    "BIGINT": "-?[0-9]+",
    "DOUBLE": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
    "TIMESTAMP": "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def _split_fields_sql(table: str) -> str:
    """Build a query that splits each line into unquoted ``fields``, which is null for an unparseable line."""
    return f"""
    SELECT *, CASE WHEN raw_line <> '' AND regexp_full_match(raw_line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all(raw_line || ',', '{_FIELD_PATTERN},', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) END AS fields
    FROM {table}"""


def _matches_type_sql(column: str, data_type: str) -> str:
    if data_type == "VARCHAR":
        return "true"
    cast_expr = f"TRY_CAST({column} AS {data_type})"
    in_range = (
        f"coalesce(isfinite({cast_expr}), false)"
        if data_type == "DOUBLE"
        else f"{cast_expr} IS NOT NULL"
    )
    return f"({column} IS NULL OR (regexp_full_match({column}, '{_TYPE_PATTERNS[data_type]}') AND {in_range}))"


def _ingest_sql(table: str, schema_ddl: str, keyless: str) -> str:
    """Build a query for each data line's status and, if valid, its typed values. ``schema_ddl`` lists ``header TYPE`` pairs."""
    column_types = dict(entry.split() for entry in schema_ddl.split(","))
    raw_columns = ", ".join(
        f"d.fields[list_position(h.fields, '{name}')] AS text_{name}"
        for name in column_types
    )
    all_types_match = " AND ".join(
        _matches_type_sql(f"text_{name}", data_type)
        for name, data_type in column_types.items()
    )
    typed_columns = ", ".join(
        f"""CASE WHEN status = 'ok' THEN TRY_CAST(text_{name} AS {data_type}) END AS "{name.lower()}" """
        for name, data_type in column_types.items()
    )
    return f"""
    WITH lines AS ({_split_fields_sql(table)}),
    bound AS (
        SELECT d.line_id, d.file_id, len(d.fields) AS width, len(h.fields) AS header_width, {raw_columns}
        FROM lines d LEFT JOIN (FROM lines WHERE line_no = 1) h USING (file_id)
        WHERE d.line_no <> 1
    ),
    rated AS (
        SELECT *, CASE WHEN header_width IS NULL THEN 'no_header'
                       WHEN width IS DISTINCT FROM header_width THEN 'malformed'
                       WHEN NOT ({all_types_match}) THEN 'bad_value'
                       WHEN {keyless} THEN 'no_key'
                       ELSE 'ok' END AS status
        FROM bound
    )
    SELECT file_id, line_id, status, {typed_columns} FROM rated"""


RENTAL_LINES_SQL = _ingest_sql(
    "rental_lines",
    """station_id BIGINT, datetime TIMESTAMP, season INT, holiday INT, workingday INT, weather INT,
    temp DOUBLE, atemp DOUBLE, humidity INT, windspeed DOUBLE, casual INT, registered INT, count INT""",
    keyless="text_station_id IS NULL OR text_datetime IS NULL",
)
_MANIFEST_LINES_SQL = _ingest_sql(
    "manifest_lines",
    """PassengerId BIGINT, Survived INT, Pclass INT, Name VARCHAR, Sex VARCHAR, Age DOUBLE, SibSp INT,
    Parch INT, Ticket VARCHAR, Fare DOUBLE, Cabin VARCHAR, Embarked VARCHAR""",
    keyless="text_PassengerId IS NULL",
)

RENTAL_CSV_INGEST_SQL = f"SELECT * EXCLUDE (file_id) FROM ({RENTAL_LINES_SQL})"

MANIFEST_CSV_INGEST_SQL = f"SELECT * EXCLUDE (file_id) RENAME (passengerid AS passenger_id) FROM ({_MANIFEST_LINES_SQL})"

CSV_SCHEMA_INFERENCE_SQL = f"""
WITH lines AS (
    SELECT 'rental_lines' AS source, * FROM ({_split_fields_sql("rental_lines")})
    UNION ALL
    SELECT 'manifest_lines', * FROM ({_split_fields_sql("manifest_lines")})
),
cells AS (
    SELECT source, file_id, line_no, len(fields) AS width, generate_subscripts(fields, 1)::INT AS position,
        unnest(fields) AS text
    FROM lines
)
SELECT source, file_id, position, h.text AS column_name, count(d.text) AS filled,
    CASE WHEN count(d.text) = 0 THEN 'string'
         WHEN bool_and({_matches_type_sql("d.text", "INT")}) THEN 'int'
         WHEN bool_and({_matches_type_sql("d.text", "BIGINT")}) THEN 'bigint'
         WHEN bool_and(regexp_full_match(d.text, '{_TYPE_PATTERNS["DOUBLE"]}')) THEN 'double'
         WHEN bool_and({_matches_type_sql("d.text", "TIMESTAMP")}) THEN 'timestamp'
         ELSE 'string' END AS inferred_type
FROM (FROM cells WHERE line_no = 1) h
LEFT JOIN (FROM cells WHERE line_no <> 1) d USING (source, file_id, width, position)
GROUP BY source, file_id, position, h.text
"""

RENTAL_SORTED_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY datetime, station_id, record_id) AS position, *
FROM (SELECT record_id, station_id, strftime(datetime, '%Y-%m-%d %H:%M:%S') AS datetime, "count" FROM rental_train)
"""

PASSENGER_CSV_EXPORT_SQL = f"""
SELECT * REPLACE (
    nullif(name, '') AS name, nullif(sex, '') AS sex, nullif(ticket, '') AS ticket,
    nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked
)
FROM ({ALL_PASSENGERS_SQL})
"""
