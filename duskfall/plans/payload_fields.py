"""Which fields the stored JSON columns hold, and in how many rows.

Each row's JSON is walked level by level inside the row, so only the distinct fields of a row leave
it, and the counts are summed up before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskfall.functions.jsontext import unwrap_sql, wrapped_parse_sql
from duskfall.session import shared_scratch

FIRST_LEVELS = 8
KEYS = ["source", "variant", "path", "value_type"]

_SCALAR_TYPE = """CASE WHEN s.v IS NULL OR is_variant_null(s.v) THEN 'null'
    WHEN schema_of_variant(s.v) = 'STRING' THEN 'string'
    WHEN schema_of_variant(s.v) = 'BOOLEAN' THEN 'boolean' ELSE 'number' END"""
_OPENED = f"""transform(values, s -> named_struct('path', s.path,
    'members', try_variant_get(s.v, '$', 'map<string,variant>'),
    'elements', try_variant_get(s.v, '$', 'array<variant>'),
    'scalar', CASE WHEN try_variant_get(s.v, '$', 'map<string,variant>') IS NULL
              AND try_variant_get(s.v, '$', 'array<variant>') IS NULL THEN {_SCALAR_TYPE} END))"""
_FIELDS = """array_union(fields, transform(opened, o -> named_struct('path', o.path, 'value_type',
    CASE WHEN o.members IS NOT NULL THEN 'object' WHEN o.elements IS NOT NULL THEN 'array'
         ELSE o.scalar END)))"""
_BELOW = """flatten(transform(opened, o -> CASE
    WHEN o.members IS NOT NULL THEN transform(map_entries(o.members), m -> named_struct(
        'path', concat(o.path, '.', m.key), 'v', m.value))
    WHEN o.elements IS NOT NULL THEN transform(o.elements, e -> named_struct(
        'path', concat(o.path, '[]'), 'v', e))
    ELSE array() END))"""


def _fields_to(texts: DataFrame, levels: int) -> DataFrame:
    """Rows per field down to so many levels. A row that goes deeper adds a field without a path."""
    nonce = "concat('f', CAST(xxhash64(text) AS STRING))"
    rows = (texts.where("text IS NOT NULL")
            .select("source", "variant", F.expr(nonce).alias("nonce"),
                    F.expr(wrapped_parse_sql("text", nonce)).alias("wrapped"))
            .select("source", "variant", F.expr(unwrap_sql("wrapped", "nonce")).alias("doc"))
            .selectExpr("source", "variant",
                        "CASE WHEN doc IS NULL THEN array() "
                        "ELSE array(named_struct('path', '$', 'v', doc)) END AS values",
                        "CASE WHEN doc IS NULL THEN "
                        "array(named_struct('path', '$', 'value_type', 'invalid')) "
                        "ELSE array() END AS fields"))
    for _ in range(levels):
        rows = (rows.selectExpr("source", "variant", "fields", f"{_OPENED} AS opened")
                .selectExpr("source", "variant", f"{_FIELDS} AS fields", f"{_BELOW} AS values"))
    deeper = "named_struct('path', CAST(NULL AS STRING), 'value_type', CAST(NULL AS STRING))"
    found = F.expr(f"IF(size(values) > 0, array_append(fields, {deeper}), fields)")
    return rows.select("source", "variant", F.inline(found)).groupBy(KEYS).agg(
        F.count("*").alias("records"))


def payload_field_inventory(texts: DataFrame) -> DataFrame:
    """Every path in the JSON column ``text``, by ``source`` and ``variant``, with the type of its
    values and ``records``: how many rows hold such a value.

    A path is '$' for the whole text, then '.' and the key for a member and '[]' for any element.
    Text that is not valid JSON has the type 'invalid'. A null text is left out.
    """
    shared_scratch(texts.sparkSession)
    levels = FIRST_LEVELS
    while True:
        found = _fields_to(texts, levels).checkpoint()
        if found.where("path IS NULL").isEmpty():
            return found
        levels *= 2


def stored_payloads(episodes: DataFrame, actions: DataFrame, events: DataFrame) -> DataFrame:
    """The JSON columns of the record tables as one: ``source``, ``variant`` and ``text``."""
    parts = [(episodes, "episodes", F.lit(None).cast("string"), "configuration_json"),
             (actions, "actions", F.col("action_type"), "kwargs_json"),
             (events, "events", F.col("data_type"), "data_json")]
    rows = [df.select(F.lit(source).alias("source"), variant.alias("variant"),
                      F.col(text).alias("text")) for df, source, variant, text in parts]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
