"""DuckDB SQL equivalent of the query in ``slotcast.queries.inputs``."""

from slotcast.queries.standard import TABLE_SCHEMAS
from slotcast.schemas import DOUBLE

TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
               count({field.name}) FILTER (NOT isnan({field.name if field.dataType == DOUBLE else 0})) AS filled,
               count(*) - filled AS missing
        FROM {table}"""
    for table, schema in TABLE_SCHEMAS.items()
    for field in schema
)
